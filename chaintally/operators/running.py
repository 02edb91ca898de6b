"""Running metrics over ordered groups of any size.

A plain window function processes a whole group in one task. Here the rows are range-partitioned by
(group, order), so a large group spans as many chunks as it needs. Metrics are computed within each chunk
and then adjusted by offsets from the group's preceding chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.sources.scratch import materialize


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of `value`, which must not be null. `RunningSum("1")` gives the row number."""

    value: str

    def local(self, name: str) -> str:
        return f"sum({self.value})"

    def carried(self, name: str) -> str:
        return f"sum({name})"

    def combined(self, name: str) -> str:
        return f"coalesce({name} + _carried_{name}, {name})"


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum of `value`, ignoring nulls."""

    value: str

    def local(self, name: str) -> str:
        return f"max({self.value})"

    def carried(self, name: str) -> str:
        return f"max({name})"

    def combined(self, name: str) -> str:
        return f"greatest({name}, _carried_{name})"


@dataclass(frozen=True)
class RunningSumMax:
    """Cumulative maximum of the `RunningSum` named by `total`, which must be listed before this metric."""

    total: str

    def local(self, name: str) -> str:
        return f"max({self.total})"

    def carried(self, name: str) -> str:
        return f"max({name} + coalesce(_carried_{self.total}, 0))"

    def combined(self, name: str) -> str:
        return f"greatest(coalesce({name} + _carried_{self.total}, {name}), _carried_{name})"


@dataclass(frozen=True)
class Lag:
    """The previous row's `value`, or null for the first row of a group. `value` must not be null."""

    value: str


RunningMetric = RunningSum | RunningMax | RunningSumMax | Lag


def with_running_metrics(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    **metrics: RunningMetric,
) -> DataFrame:
    """Add one column per metric, grouped by `group_by` and ordered by `order_by`, which must have no ties."""
    group_key = f"struct({', '.join(group_by)})" if group_by else "0"
    chunk_metrics = materialize(
        _compute_chunk_metrics(df, group_by, order_by, metrics)
    ).selectExpr("*", f"{group_key} AS _group")
    # Safe to broadcast: at most two rows per chunk regardless of data size. See `_compute_chunk_offsets`.
    offsets = F.broadcast(_compute_chunk_offsets(chunk_metrics, metrics))
    metric_exprs = [
        (
            f"coalesce(_before_{name}, _carried_{name}) AS {name}"
            if isinstance(metric, Lag)
            else f"{metric.combined(name)} AS {name}"
        )
        for name, metric in metrics.items()
    ]
    return chunk_metrics.join(offsets, ["_chunk", "_group"], "left").selectExpr(
        *df.columns, *metric_exprs
    )


def _compute_chunk_metrics(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    metrics: dict[str, RunningMetric],
) -> DataFrame:
    chunks = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_chunk", F.spark_partition_id()
    )
    chunk_window = Window.partitionBy("_chunk", *group_by).orderBy(*order_by)
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunks = chunks.withColumn("_row", F.row_number().over(chunk_window))
    for name, metric in metrics.items():
        if isinstance(metric, Lag):
            value = F.expr(metric.value)
            chunks = chunks.withColumns(
                {name: value, f"_before_{name}": F.lag(value).over(chunk_window)}
            )
        else:
            chunks = chunks.withColumn(
                name, F.expr(metric.local(name)).over(cumulative_window)
            )
    return chunks


def _compute_chunk_offsets(
    chunk_metrics: DataFrame, metrics: dict[str, RunningMetric]
) -> DataFrame:
    """Compute each group's offsets from preceding chunks. Only a chunk's first and last groups can span chunks."""
    chunk_bounds = chunk_metrics.groupBy("_chunk").agg(
        F.expr("min(_group) AS _first"),
        F.expr(f"max(struct(_group, _row, {', '.join(metrics)})) AS _last"),
    )
    boundary_groups = chunk_bounds.selectExpr(
        "_chunk",
        "_last",
        "explode(array_distinct(array(_first, _last._group))) AS _group",
    )
    boundary_groups = boundary_groups.selectExpr(
        "_chunk",
        "_group",
        *(
            f"IF(_group = _last._group, _last.{name}, NULL) AS {name}"
            for name in metrics
        ),
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name, metric in metrics.items():
        offset_expr = (
            f"last({name}, true)" if isinstance(metric, Lag) else metric.carried(name)
        )
        boundary_groups = boundary_groups.withColumn(
            f"_carried_{name}", F.expr(offset_expr).over(preceding_window)
        )
    return boundary_groups.drop(*metrics)
