"""Compaction for a store that receives many small commits."""

from chaintally.plans import layout
from chaintally.sources.files import Folder
from chaintally.sources.store import Store

# Each commit adds one or two folders to a table. `tidy` compacts the table once it has this many.
TIDY_AT_FOLDERS = 32


def compact(store: Store, min_folders: int = 2) -> list[str]:
    """Rewrite each table that has at least `min_folders` folders, applying its deletes.

    Afterwards every row is in its partition and reads need no anti-joins. Returns the names of the rewritten tables.
    """
    fragmented_tables = _find_fragmented_tables(store, min_folders)
    if fragmented_tables:
        with store.change() as change:
            for table in fragmented_tables:
                layout.overwrite_table(change, table, store.read(table))
    return fragmented_tables


def tidy(store: Store) -> None:
    """Compact incrementally, at a cost proportional to the newly written data rather than to table size.

    Merges the smaller half of each fragmented table's folders. A table is fully rewritten only when the
    combined size of its other folders exceeds that of its largest.
    """
    fragmented_tables = _find_fragmented_tables(store, TIDY_AT_FOLDERS)
    if fragmented_tables:
        root = Folder(store.spark, store.root)
        with store.change() as change:
            for table in fragmented_tables:
                sizes = {folder: root.size(folder) for folder in store.folders(table)}
                if sum(sizes.values()) > 2 * max(sizes.values()):
                    layout.overwrite_table(change, table, store.read(table))
                else:
                    change.gather(
                        table, set(sorted(sizes, key=sizes.get)[: len(sizes) // 2 + 1])
                    )


def _find_fragmented_tables(store: Store, min_folders: int) -> list[str]:
    return [table for table in store.tables if len(store.folders(table)) >= min_folders]
