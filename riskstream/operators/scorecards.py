"""Apply scorecards to records and evaluate their rules against the labels."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, inline, lit, struct, zeroifnull

from riskstream.functions.numbers import is_binary
from riskstream.models import FeatureSpec
from riskstream.operators.aggregates import aggregate_and_unpivot
from riskstream.operators.lookups import apply_in_pages, iterate_rows
from riskstream.rules import Rule, Scorecard

# Maximum number of rules from a rule table to evaluate in a single scan.
RULES_PER_PASS = 64


def count_rule_hits(records: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return counts and default rates of the labelled records each rule does and doesn't match."""
    rules_by_col = {f"hit_{i}": rule for i, rule in enumerate(scorecard.rules)}
    labelled = records.filter(is_binary("label")).select(
        "label",
        *(rule.fires().alias(hit_col) for hit_col, rule in rules_by_col.items()),
    )
    aggs_by_rule = {
        rule.name: [
            lit(rule.points).alias("points"),
            expr(f"count_if({hit_col}) AS n_fired"),
            expr(f"count_if(NOT {hit_col}) AS n_other"),
            expr(f"avg(if({hit_col}, label, NULL)) AS default_rate_fired"),
            expr(f"avg(if({hit_col}, NULL, label)) AS default_rate_other"),
        ]
        for hit_col, rule in rules_by_col.items()
    }
    return aggregate_and_unpivot(labelled, [], "rule_name", aggs_by_rule)


def sweep_cutoffs(records: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return each risk score's default count and its accuracy as a cutoff.

    A record is predicted to default if its score is strictly above the cutoff.
    """
    score_counts = (
        scorecard.score(records.filter(is_binary("label")))
        .groupBy("risk_score")
        .agg(expr("count(*) AS n_rows"), expr("sum(label) AS n_defaults"))
    )
    # An unpartitioned window is safe here: there is only one row per distinct score.
    score_window = Window.orderBy(desc("risk_score"))
    above_cutoff = score_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return score_counts.withColumns(
        {
            "n_above": zeroifnull(F.sum("n_rows").over(above_cutoff)),
            "n_defaults_above": zeroifnull(F.sum("n_defaults").over(above_cutoff)),
            "all_rows": F.sum("n_rows").over(full_window),
            "all_others": F.sum(expr("n_rows - n_defaults")).over(full_window),
        }
    ).selectExpr(
        "* EXCEPT (all_rows, all_others)",
        "(n_defaults_above + all_others - (n_above - n_defaults_above)) / all_rows AS accuracy",
    )


def audit_labels(records: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Report per-batch violations (high-risk records labelled 0) and low-risk label noise."""
    return (
        scorecard.score(records)
        .withColumn("is_labelled", is_binary("label"))
        .groupBy("batch_id")
        .agg(
            expr("count_if(NOT is_labelled) AS n_unlabelled"),
            expr("count_if(is_labelled AND is_high_risk) AS n_high"),
            expr("count_if(is_labelled AND NOT is_high_risk) AS n_low"),
            expr("count_if(is_high_risk AND label = 0) AS n_violations"),
            expr(
                "avg(if(is_labelled AND NOT is_high_risk, label, NULL)) AS noise_rate"
            ),
        )
    )


def score_by_rule_table(
    records: DataFrame, key: str, rules: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute ``n_hits`` and ``score`` for each record and each ``scorecard_id`` in a rule table.

    Rules are compiled to column expressions and evaluated in one scan, with no join or shuffle.
    A rule table too large for one query plan takes several scans, and the partial scores are
    summed by ``key``, which must be unique.
    """

    def score_page(page: Sequence[Row]) -> DataFrame:
        scorecards = defaultdict(list)
        for row in page:
            scorecards[row.scorecard_id].append(_parse_rule(row, spec))
        results = array(
            *(_scorecard_result(*scorecard) for scorecard in scorecards.items())
        )
        typed = results.cast(
            "array<struct<scorecard_id: bigint, n_hits: bigint, score: bigint>>"
        )
        return records.select(key, inline(typed))

    def sum_scores(partial_scores: DataFrame) -> DataFrame:
        return partial_scores.groupBy(key, "scorecard_id").agg(
            expr("sum(n_hits) AS n_hits"), expr("sum(score) AS score")
        )

    return apply_in_pages(
        iterate_rows(rules, RULES_PER_PASS), RULES_PER_PASS, score_page, sum_scores
    )


def _parse_rule(row: Row, spec: FeatureSpec) -> Rule:
    """Parse a rule table row. The operand is None if the comparison doesn't fit the field type."""
    if row.comparison == "in":
        operand = row.match_values if row.field_name in spec.categories else None
    else:
        operand = row.threshold if row.field_name in spec.numbers else None
    return Rule(str(row.rule_id), row.field_name, row.comparison, operand, row.points)


def _scorecard_result(scorecard_id: int, rules: Sequence[Rule]) -> Column:
    hits = [rule.fires().cast("bigint") for rule in rules]
    points = [hit * rule.points for hit, rule in zip(hits, rules)]
    return struct(
        lit(scorecard_id).alias("scorecard_id"),
        sum(hits).alias("n_hits"),
        sum(points).alias("score"),
    )
