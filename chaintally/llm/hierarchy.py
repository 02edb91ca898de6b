"""Hierarchical priors estimated from the other rows in a row's nested groups, such as its host and directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.relational import skew_join


def sum_arrays(column: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise sum of arrays of length `width`."""
    return F.array(*(F.sum(F.col(column)[i]) for i in range(width)))


def with_priors(
    df: DataFrame,
    group_stats_df: DataFrame,
    strengths: Mapping[str, float],
    global_prior: Sequence[float],
) -> DataFrame:
    """Add a `<level>_prior` array of probabilities to `df` for each level of the hierarchy.

    `df` has an `evidence` array of probabilities. `strengths` maps the level columns, ordered from coarsest to
    finest, to their pseudo-counts. `group_stats_df` has the row count (`members`) and summed evidence (`mass`) for
    each combination of level values.

    A level's prior is its group's mean evidence, shrunk toward the parent level's prior, which is weighted by the
    pseudo-count. The coarsest level uses `global_prior` as its parent. To avoid double counting, each level
    excludes the row's own subgroup, and the finest level excludes the row itself. A level with a null key inherits
    the parent prior.
    """
    levels = list(strengths)
    # Struct join keys are null-safe: they compare equal even when their fields are null.
    keys = {
        f"_{level}_key": F.struct(*levels[: depth + 1])
        for depth, level in enumerate(levels)
    }
    keyed_df = group_stats_df.withColumns(keys)
    totals_df = keyed_df.select(*keys)
    for level, key in zip(levels, keys):
        members = F.sum("members")
        mass = sum_arrays("mass", len(global_prior))
        level_totals_df = keyed_df.groupBy(key).agg(
            members.alias(f"_{level}_members"), mass.alias(f"_{level}_mass")
        )
        totals_df = skew_join(totals_df, level_totals_df, [key])

    *ancestor_keys, leaf_key = keys
    joined_df = skew_join(
        df.withColumn(leaf_key, keys[leaf_key]),
        totals_df.drop(*ancestor_keys),
        [leaf_key],
    )
    stat_cols = [(f"_{level}_members", f"_{level}_mass") for level in levels]
    prior = f"array({', '.join(f'{float(prob)!r}D' for prob in global_prior)})"
    for level, (members, mass), (own_members, own_mass) in zip(
        levels, stat_cols, [*stat_cols[1:], ("1", "evidence")]
    ):
        strength = f"{float(strengths[level])!r}D"
        shrinkage_expr = f"""transform({prior}, (above, i) -> IF({level} IS NULL, above,
            (greatest({mass}[i] - {own_mass}[i], 0) + {strength} * above)
            / ({members} - {own_members} + {strength})))"""
        prior = f"{level}_prior"
        joined_df = joined_df.withColumn(prior, F.expr(shrinkage_expr))
    return joined_df.drop(*totals_df.columns)
