"""Quality rules learned as a decision list, by sequential covering with reduced-error pruning (Cohen, 1995).

Each rule is a conjunction of thresholds that rejects a document. It is grown on two thirds of the examples and pruned
on the rest; the examples it covers are then removed and the next rule is learned. Spark aggregates the examples at
every step, and the final list compiles to a single CASE expression. No Python runs on the executors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chaintally.llm.labelled import sample_labelled_texts
from chaintally.llm.text_statistics import FEATURES, with_statistics
from chaintally.sources.scratch import Scratch

# Number of histogram bins per power of two. Candidate thresholds lie between adjacent bins.
_BINS_PER_DOUBLING = 8
# A rule must reject at least this many bad examples.
_MIN_SUPPORT = 2


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order, each a conjunction of SQL conditions."""

    rules: tuple[tuple[str, ...], ...] = ()

    def first_match(self) -> Column:
        """Return a column with the SQL text of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(F.expr(_all_of(rule)), _all_of(rule))
        return case_expr


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, statistics (see `with_statistics`), first matching `rule` and `kept` flag.

    A document is kept unless it fails the base checks or matches a rule. Null and empty texts fail the base checks.
    Rows are evaluated independently, including duplicates and rows with a null `doc_id`. Other columns are ignored.
    """
    return _with_rule_results(docs.select("doc_id", "text"), rules).drop("text")


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `apply_quality_rules` keeps, with all their columns, in one pass without a shuffle."""
    return (
        _with_rule_results(docs.selectExpr("text", "struct(*) AS doc"), rules)
        .filter("kept")
        .select("doc.*")
    )


def _with_rule_results(df: DataFrame, rules: DecisionList) -> DataFrame:
    evaluated = with_statistics(df).withColumn("rule", rules.first_match())
    return evaluated.selectExpr("*", "NOT base_failed AND rule IS NULL AS kept")


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents which pass the base checks but are labelled 0 in `labels` (doc_id, label).

    Trains on a sample of at most `max_examples` labelled documents. Returns no rules if there are no such examples.
    """
    examples = with_statistics(
        sample_labelled_texts(docs, labels, max_examples)
    ).filter("NOT base_failed")
    examples = examples.selectExpr(
        *FEATURES, "label = 0 AS bad", "pmod(hash(doc_id), 3) > 0 AS grows"
    )
    with Scratch(docs.sparkSession) as scratch:
        return learn_decision_list(scratch.keep(examples), list(FEATURES))


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    max_rules: int = 12,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that match `bad` examples, growing them on rows flagged `grows` and pruning them on the rest.

    `features` must be finite, non-negative numeric columns. Ties between thresholds go to the widest relative gap.
    """
    rules = []
    while len(rules) < max_rules and (
        rule := _prune_rule(examples, _grow_rule(examples, features, max_conditions))
    ):
        rules.append(rule)
        examples = examples.filter(f"NOT ({_all_of(rule)})")
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> list[str]:
    """Greedily add the condition with the highest information gain until the rule covers no good examples."""
    covered, conditions = examples.filter("grows"), []
    while len(conditions) < max_conditions:
        splits = list(
            _generate_candidate_splits(_compute_histograms(covered, features))
        )
        if not splits:
            break
        *_, condition, is_pure = max(splits)
        conditions.append(condition)
        if is_pure:
            break
        covered = covered.filter(condition)
    return conditions


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return example counts sorted by feature and bin. Log-scale binning limits a feature to a few hundred bins."""
    values = examples.select("bad", *(F.col(name).cast("double") for name in features))
    bins = values.unpivot("bad", list(features), "feature", "value").groupBy(
        "feature", F.expr(f"floor(log2(value) * {_BINS_PER_DOUBLING})")
    )
    agg_exprs = (
        "min(value) AS low",
        "max(value) AS high",
        "count_if(bad) AS bad",
        "count(*) AS total",
    )
    return sorted(
        bins.agg(*map(F.expr, agg_exprs)).collect(),
        key=lambda row: (row.feature, row.low),
    )


def _generate_candidate_splits(
    histograms: list[Row],
) -> Iterator[tuple[float, float, str, bool]]:
    """Yield (FOIL gain, relative gap, SQL condition, is_pure) for each split that raises the share of bad examples."""
    for feature, bins in groupby(histograms, key=lambda row: row.feature):
        bins = list(bins)
        parent_bad = sum(row.bad for row in bins)
        parent_total = sum(row.total for row in bins)
        bad_below = total_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.bad
            total_below = total_below + lower.total
            counts_by_op = {
                "<=": (bad_below, total_below),
                ">": (parent_bad - bad_below, parent_total - total_below),
            }
            for op, (bad, total) in counts_by_op.items():
                if bad * parent_total > parent_bad * total:
                    gain = bad * math.log(bad * parent_total / (parent_bad * total))
                    condition = (
                        f"{feature} {op} {_rounded_midpoint(lower.high, upper.low)!r}"
                    )
                    yield gain, 1 - lower.high / upper.low, condition, bad == total


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it near the middle of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 8
    )


def _prune_rule(examples: DataFrame, conditions: list[str]) -> tuple[str, ...]:
    """Return the rule prefix with the lowest pruning-set error, or () if it increases error or lacks support."""
    if not conditions:
        return ()
    prefixes = [tuple(conditions[:length]) for length in range(len(conditions), 0, -1)]
    prefix_metrics = examples.selectExpr(
        *(
            f"""struct(count_if({predicate} AND NOT grows AND bad) - count_if({predicate} AND NOT grows AND NOT bad) AS worth,
                count_if({predicate} AND bad) AS bad, count_if({predicate} AND NOT bad) AS good)"""
            for predicate in map(_all_of, prefixes)
        )
    ).first()
    rule, metrics = max(zip(prefixes, prefix_metrics), key=lambda pair: pair[1].worth)
    return (
        rule
        if metrics.worth >= 0 and metrics.bad >= max(_MIN_SUPPORT, metrics.good + 1)
        else ()
    )


def _all_of(conditions: Sequence[str]) -> str:
    return " AND ".join(conditions)
