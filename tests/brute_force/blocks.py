"""Brute-force reference queries over stored blocks and node polls."""

from itertools import groupby

from tests.brute_force.tables import group_by


def _min_by_hash(blocks):
    return min(blocks, key=lambda block: block.block_hash)


def next_hash_fill(tables):
    for block in tables.blocks:
        next_blocks = tables.by_height.get(block.height + 1)
        next_hash = (
            _min_by_hash(next_blocks).block_hash if next_blocks else block.next_hash
        )
        is_unlinked = next_hash is None and block.height < max(tables.by_height)
        yield block.block_hash, block.height, next_hash, next_hash != block.next_hash, is_unlinked


def append_block_link(tables):
    blocks = {
        height: _min_by_hash(candidates)
        for height, candidates in sorted(tables.by_height.items())
    }
    states = {}
    for height, block in blocks.items():
        can_append = height <= 0 or states.get(height - 1) in ("stored", "appended")
        states[height] = (
            "stored" if block.processed else "appended" if can_append else "refused"
        )
    for height, block in blocks.items():
        is_linked = height + 1 > 0 and states.get(height + 1) == "appended"
        yield height, block.block_hash, states[height], (
            blocks[height + 1].block_hash if is_linked else block.next_hash
        )


def blocks_unprocessed(tables):
    return {(block.height,) for block in tables.blocks if not block.processed}


def skipped_heights(tables):
    heights = sorted(height for height in tables.by_height if height >= 0)
    return [
        (low + 1, high - 1, high - low - 1)
        for low, high in zip([-1, *heights], heights)
        if high - low > 1
    ]


def _polls(tables):
    polls = [
        poll
        for poll in tables.rows("node_polls")
        if poll.chain_name == "main" and poll.tip_height is not None
    ]
    return sorted(polls, key=lambda poll: poll.poll_id)


def _complete_polls(tables):
    return [poll for poll in _polls(tables) if poll.best_hash is not None]


def sync_plan(tables):
    yield from (("initial", "skipped", *gap) for gap in skipped_heights(tables))
    start = max([-1, *tables.by_height]) + 1
    for poll in _polls(tables)[-1:]:
        end = poll.tip_height - 3
        if start <= end:
            yield from (
                (stage, "new", start, end, end - start + 1)
                for stage in ("initial", "catch_up")
            )


def best_block(tables):
    if tables.blocks:
        tip = _min_by_hash(tables.by_height[max(tables.by_height)])
        node_tips = [
            (poll.tip_height, poll.best_hash, poll.tip_height - tip.height)
            for poll in _polls(tables)
        ]
        yield tip.height, tip.block_hash, *(
            node_tips[-1] if node_tips else (None, None, None)
        )


def chain_status_changes(tables):
    polls = _complete_polls(tables)
    for prev_poll, poll in zip([None, *polls], polls):
        row = poll.poll_id, poll.polled_at, poll.tip_height, poll.best_hash
        if prev_poll is None:
            yield *row, None, "first"
        elif (prev_poll.tip_height, prev_poll.best_hash) != (
            poll.tip_height,
            poll.best_hash,
        ):
            height_delta = poll.tip_height - prev_poll.tip_height
            yield *row, height_delta, (
                "advance"
                if height_delta > 0
                else "rewind" if height_delta < 0 else "replace"
            )


def node_outages(tables):
    valid_ids = {poll.poll_id for poll in _complete_polls(tables)}
    polls = sorted(tables.rows("node_polls"), key=lambda poll: poll.poll_id)
    for outage in [
        list(group)
        for valid, group in groupby(polls, lambda poll: poll.poll_id in valid_ids)
        if not valid
    ]:
        main_or_unknown = [poll for poll in outage if poll.chain_name in ("main", None)]
        warmup_count = sum(poll.error_code == -28 for poll in main_or_unknown)
        bounds = (
            outage[0].poll_id,
            outage[-1].poll_id,
            outage[0].polled_at,
            outage[-1].polled_at,
        )
        yield *bounds, warmup_count, len(outage) - len(main_or_unknown), len(
            main_or_unknown
        ) - warmup_count


def stream_reorg_alerts(tables):
    for height, polls in group_by(
        _complete_polls(tables), lambda poll: poll.tip_height
    ).items():
        conflicts = [poll for poll in polls if poll.best_hash != polls[0].best_hash]
        if conflicts:
            n_hashes = len({poll.best_hash for poll in polls})
            yield height, n_hashes, polls[0].best_hash, polls[-1].best_hash, conflicts[
                0
            ].poll_id, conflicts[0].polled_at


def audit_chain_continuity(tables):
    for block in tables.blocks:
        prev_hashes, current_hashes, next_hashes = (
            [
                other.block_hash
                for other in tables.by_height.get(block.height + offset, [])
            ]
            for offset in (-1, 0, 1)
        )
        rules = {
            "missing_parent": block.height > 0 and not prev_hashes,
            "wrong_parent": prev_hashes and block.prev_hash not in prev_hashes,
            "wrong_next": block.next_hash is not None
            and next_hashes
            and block.next_hash not in next_hashes,
            "no_next": block.next_hash is None
            and not next_hashes
            and block.height < max(tables.by_height),
            "contested": len(current_hashes) > 1,
        }
        yield from (
            (block.block_hash, rule, block.height)
            for rule, violated in rules.items()
            if violated
        )


def audit_node_agreement(tables):
    polls_by_height = group_by(_complete_polls(tables), lambda poll: poll.tip_height)
    for block in tables.blocks:
        tips = [poll.best_hash for poll in polls_by_height.get(block.height, [])]
        if not tips:
            yield block.block_hash, block.height, None, "unpolled"
        elif block.block_hash not in tips:
            yield block.block_hash, block.height, tips[-1], "never_reported"
        else:
            yield block.block_hash, block.height, tips[-1], (
                "agrees" if block.block_hash == tips[-1] else "superseded"
            )
