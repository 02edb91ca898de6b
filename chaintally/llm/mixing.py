"""Mix sources to target weights using the cube method of balanced sampling (Deville and Tillé, 2004).

A source with a sampling rate of 1.4 contributes each document once, plus a second copy with probability 0.4.
Independent sampling would miss the target because of sampling variance. Instead, the flight phase runs a random walk
on the inclusion probabilities until nearly all are 0 or 1, preserving their expectations as well as the expected
token and document counts. The landing phase rounds the few that remain.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.texts import Words, map_texts
from chaintally.operators.relational import skew_join, stack
from chaintally.operators.running import RunningSum, with_running_metrics
from chaintally.sources.scratch import Scratch, materialize

# The flight phase leaves at most this many undecided documents, few enough to enumerate every possible rounding.
LANDING_DOCS = 12
# Landing-phase penalty for each extra or missing document, as a fraction of the mean tokens per document.
_DOC_GAP_COST = 0.02
_ROUNDING_TOLERANCE = 1e-9


def count_document_words(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size`, the word count of its `text` (0 for null text)."""
    return map_texts(
        docs.select("doc_id", "source", "text"),
        lambda texts: [Words.of(texts).counts],
        "size bigint",
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` by cycling through `weights`, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_metrics(
        sources, [], [F.asc_nulls_last("source")], place=RunningSum("1")
    )
    return ranked.select(
        "source",
        F.lit(list(weights))[(F.col("place") - 1) % len(weights)].alias("weight"),
    )


def mix_sources(
    doc_sizes: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_docs: int = 2048,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns each row's `doc_id`, `source`, `size` and `copies`, along with its source's `source_size` and `target`.

    A budget of `volume` times the total size is allocated according to `weights` (source, weight). Each target is
    capped at `max_repeats` times its source's size, and the excess is redistributed. Null is treated as a regular
    source, and sources without a positive weight get a target of 0. A null size counts as 0. All rows are counted,
    including duplicates and rows with a null `doc_id`; other columns are ignored. The result is deterministic for
    the same rows and seed, regardless of partitioning.

    The flight phase runs in random blocks of about `block_docs` documents and repeats on the rows left undecided,
    so no task has to hold an entire source.
    """
    if block_docs < 4 * LANDING_DOCS:
        raise ValueError(
            f"blocks of {block_docs} documents would leave too many undecided"
        )
    # Wrap the source in a struct to get a null-safe join key.
    doc_sizes = doc_sizes.selectExpr(
        "doc_id", "struct(source) AS stratum", "greatest(bigint(size), 0) AS size"
    )
    with Scratch(doc_sizes.sparkSession) as scratch:
        doc_sizes = scratch.keep(doc_sizes)
        targets = scratch.keep(
            _allocate_target_sizes(
                scratch.keep(_join_source_weights(doc_sizes, weights)),
                volume,
                max_repeats,
            )
        )
        rate_expr = (
            f"least(coalesce(try_divide(target, source_size), 0), {max_repeats})"
        )
        undecided = skew_join(
            _number_duplicates(doc_sizes), targets, ["stratum"]
        ).selectExpr("*", f"double({rate_expr}) AS copies")
        decided = []
        while not decided or not undecided.isEmpty():
            sampled = scratch.keep(
                _run_flight_in_blocks(undecided, block_docs, seed, len(decided))
            )
            decided.append(sampled.filter("copies = floor(copies)"))
            undecided = sampled.filter("copies != floor(copies)")
        columns = (
            "doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
            "int(copies) AS copies",
        )
        return materialize(stack(*decided).selectExpr(*columns))


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    sources = doc_sizes.groupBy("stratum").agg(
        F.expr("sum(size) AS source_size"), F.expr("count(*) AS open_docs")
    )
    weights = weights.groupBy(F.expr("struct(source) AS stratum")).agg(
        F.expr("double(max(weight)) AS weight")
    )
    return sources.join(weights, "stratum", "left").withColumn(
        "weight", F.expr("greatest(weight, 0)")
    )


def _allocate_target_sizes(
    sources: DataFrame, volume: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the size per unit weight until uncapped sources absorb the rest."""
    cap_expr = f"{max_repeats} * source_size"
    level = 0.0
    while True:
        is_capped = f"weight * {level!r}D > {cap_expr}"
        remaining_budget = f"{float(volume)!r}D * sum(source_size) - sum(IF({is_capped}, {cap_expr}, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.expr(f"least(weight * {level!r}D, {cap_expr})")
            ).drop("weight")
        level = next_level


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a `repeat` index that distinguishes duplicate rows, so they don't all hash to the same block."""
    chunk_size = 10_000
    chunks = (
        df.groupBy(*df.columns)
        .count()
        .selectExpr("*", f"explode(sequence(1, count, {chunk_size})) AS first")
    )
    return chunks.selectExpr(
        *df.columns,
        f"explode(sequence(first, least(first + {chunk_size - 1}, count))) AS repeat",
    )


def _run_flight_in_blocks(
    docs: DataFrame, block_docs: int, seed: int, iteration: int
) -> DataFrame:
    """Run the flight phase on each block, then the landing phase for sources that fit in a single block.

    `open_docs` is an upper bound on a source's row count.
    """
    num_blocks_expr = f"ceil(open_docs / {block_docs})"
    hashed = docs.selectExpr(
        "*", f"xxhash64({seed}, {iteration}, doc_id, stratum, size, repeat) AS draw"
    )
    bucketed = hashed.selectExpr(
        "*",
        f"pmod(draw, {num_blocks_expr}) AS block",
        f"{num_blocks_expr} = 1 AS lands",
    )
    sampled = bucketed.groupBy("stratum", "block").applyInArrow(
        _sample_block, docs.schema.toNullable()
    )
    return sampled.withColumn(
        "open_docs", F.expr(f"{num_blocks_expr} * {LANDING_DOCS}")
    )


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("draw")
    probs, base_copies = np.modf(block["copies"].to_numpy())
    sizes = block["size"].to_numpy().astype(np.float64)
    rng = np.random.default_rng(block["draw"][0].as_py() % 2**64)
    if block["lands"][0].as_py():
        probs = run_landing_phase(
            run_flight_phase(round_oversized_docs(probs, sizes, rng), sizes, rng), sizes
        )
    else:
        probs = run_flight_phase(probs, sizes, rng)
    return block.drop_columns(["draw", "block", "lands", "copies"]).append_column(
        "copies", [base_copies + probs]
    )


def round_oversized_docs(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the probabilities of documents too long for the landing phase to balance, and rescale the others.

    Runs before the flight phase. Preserves the expected token count, as far as the other documents can compensate,
    at the expense of the expected document count.
    """
    probs = probs.copy()
    while len(undecided := _sort_undecided_by_size(probs, sizes)) > LANDING_DOCS:
        largest, others = undecided[0], undecided[1:]
        if (
            sizes[largest] <= sizes[undecided[1 : LANDING_DOCS // 2]].sum()
            or not sizes[others].any()
        ):
            break
        expected = probs[others] @ sizes[others]
        total = sizes[others].sum()
        # Tokens required from the other documents if the largest is excluded (index 0) or included (index 1).
        required = expected + sizes[largest] * (probs[largest] - np.array([0, 1]))
        feasible = np.clip(required, 0, total)
        included = (
            np.abs(required - feasible).argmin()
            if (required != feasible).any()
            else int(rng.random() < probs[largest])
        )
        if feasible[included] < expected:
            probs[others] *= feasible[included] / expected
        else:
            probs[others] = 1 - (1 - probs[others]) * (total - feasible[included]) / (
                total - expected
            )
        probs[largest] = included
    return probs


def _sort_undecided_by_size(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    undecided = np.flatnonzero(probs % 1)
    return undecided[np.argsort(-sizes[undecided], kind="stable")]


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most `LANDING_DOCS` probabilities to 0 or 1, preserving their sum and size-weighted sum.

    The two constraints leave each triple of documents one degree of freedom. All triples are updated at once: each
    steps forward or backward until a member reaches 0 or 1, with odds chosen to preserve every expectation. The
    longest few documents are held out, because only they can offset the rounding error of a much longer document
    in the landing phase.
    """
    probs = probs.copy()
    while len(undecided := _sort_undecided_by_size(probs, sizes)) > LANDING_DOCS:
        # Group documents of similar size: a long document's probability could barely change alongside two short ones.
        active = undecided[LANDING_DOCS // 2 :]
        num_triples = min(len(active) // 3, len(undecided) - LANDING_DOCS)
        triples = active[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward = _max_step_size(probs[triples], direction)
        backward = _max_step_size(probs[triples], -direction)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = probs[triples] + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step each row can take along its direction before a probability reaches 0 or 1."""
    slack = np.where(direction > 0, 1 - probs, probs)
    return np.divide(
        slack, np.abs(direction), out=np.full_like(slack, np.inf), where=direction != 0
    ).min(axis=1)


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimize the deviation from the expected token and document counts."""
    undecided = np.flatnonzero(probs % 1)
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = roundings - probs[undecided]
    cost = np.abs(errors @ sizes[undecided]) + _DOC_GAP_COST * max(
        sizes.mean(), 1
    ) * np.abs(errors.sum(axis=1))
    rounded = probs.copy()
    rounded[undecided] = roundings[cost.argmin()]
    return rounded
