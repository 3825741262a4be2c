"""Data quality rules that observations, features and forecasts must pass before publishing.

Survey data always has some errors, so each rule is evaluated on its failure rate. Every audit
returns one row per ``rule``, with the number of items ``checked`` and the number that failed
(``faults``). An empty table fails ``no_figures`` and passes the rules that have nothing to check.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rentlens.domain import DEFAULT_EDITION, PLAUSIBLE_RANGES, RENT, VACANCY, Edition
from rentlens.functions.markets import has_metric, is_headline
from rentlens.operators.quality import headline_columns
from rentlens.operators.star import split_overlong
from rentlens.sources.warehouse import StarSchema

RULES = {
    "no_figures": "the table holds no figure at all",
    "lost_cities": "expected cities are absent",
    "repeated_totals": "city totals are given more than once",
    "missing_period": "cities lack one of the two survey dates",
    "vacancy_range": "city vacancies are implausible",
    "rent_range": "city rents are implausible",
    "tightness_range": "tightness scores lie outside 0 to 1",
    "missing_headline": "cities lack a headline figure or rank",
    "incomplete_forecast": "forecasts lack their rent or a bound",
    "rent_not_positive": "predicted rents are zero or less",
    "broken_interval": "intervals are empty or miss their prediction",
}

RuleCounts = tuple[Column, Column]


@dataclass(frozen=True)
class Tolerance:
    """Maximum allowed failure rates: ``share`` by default, with overrides in ``by_rule``."""

    share: float = 0.0
    by_rule: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := self.by_rule.keys() - RULES.keys():
            raise ValueError(
                f"There is no rule {min(unknown)}; choose from {', '.join(RULES)}"
            )
        if not all(0 <= share <= 1 for share in (self.share, *self.by_rule.values())):
            raise ValueError("A tolerated share must be from 0 to 1")

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add each rule's ``fault_share`` and ``passed`` flag. The threshold is inclusive."""
        thresholds = [float(self.by_rule.get(rule, self.share)) for rule in RULES]
        threshold = map_from_arrays(lit(list(RULES)), lit(thresholds))[col("rule")]
        failure_rate = coalesce(try_divide("faults", "checked"), lit(0.0))
        return findings.withColumns(
            {"fault_share": failure_rate, "passed": failure_rate <= threshold}
        )


def audit_observations(
    observations: DataFrame, expected: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Audit observations, which should include every ``city`` in ``expected``."""
    is_total = col("is_cma_total")
    period_flags = (
        bool_or(col("survey_date").eqNullSafe(period.date))
        for period in edition.periods
    )
    findings = _evaluate_rules_by_city(
        observations,
        expected,
        has_metric(),
        missing_period=_group_level_rule(~least(*period_flags)),
        vacancy_range=_row_level_rule(
            when(is_total, ~col(VACANCY).between(*PLAUSIBLE_RANGES[VACANCY]))
        ),
        rent_range=_row_level_rule(
            when(is_total, ~col(RENT).between(*PLAUSIBLE_RANGES[RENT]))
        ),
    )
    return findings.union(
        _check_duplicate_totals(observations, "city", "survey_date", "bedroom_type")
    )


def audit_load(
    observations: DataFrame, warehouse: StarSchema, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Audit the rows that would overwrite the stored facts, excluding quarantined rows.

    Every city with an existing fact row is expected. Cities found only in the dimension are not.
    """
    fact_city_ids = warehouse.vacancy_rates.select("city_id").union(
        warehouse.avg_rents.select("city_id")
    )
    accepted, _ = split_overlong(observations)
    return audit_observations(
        accepted, warehouse.with_city(fact_city_ids.distinct()), edition
    )


def audit_features(
    features: DataFrame, expected: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Audit a feature table. A city with no headline row also fails ``missing_headline``."""
    is_complete = least(*(col(name).isNotNull() for name in headline_columns(edition)))
    findings = _evaluate_rules_by_city(
        features,
        expected,
        coalesce(*edition.value_columns).isNotNull(),
        tightness_range=_row_level_rule(~col("market_tightness").between(0, 1)),
        missing_headline=_group_level_rule(count_if(is_headline() & is_complete) == 0),
    )
    return findings.union(_check_duplicate_totals(features, "city", "bedroom_type"))


def audit_forecasts(forecasts: DataFrame, expected: DataFrame) -> DataFrame:
    """Audit forecasts. The interval check skips rows with a null prediction or bound."""
    predicted, lower, upper = map(col, ("predicted_rent", "lower_ci", "upper_ci"))
    is_complete = predicted.isNotNull() & lower.isNotNull() & upper.isNotNull()
    is_valid_interval = predicted.between(lower, upper) & (lower < upper)
    return _evaluate_rules_by_city(
        forecasts,
        expected,
        predicted.isNotNull(),
        incomplete_forecast=_row_level_rule(~is_complete),
        rent_not_positive=_row_level_rule(predicted <= 0),
        broken_interval=_row_level_rule(when(is_complete, ~is_valid_interval)),
    )


def audit_zone_forecasts(forecasts: DataFrame, expected: DataFrame) -> DataFrame:
    """Audit zone-level forecasts, which have no prediction intervals."""
    predicted = col("predicted_rent")
    return _evaluate_rules_by_city(
        forecasts,
        expected,
        predicted.isNotNull(),
        incomplete_forecast=_row_level_rule(predicted.isNull()),
        rent_not_positive=_row_level_rule(predicted <= 0),
    )


def _row_level_rule(is_violation: Column) -> RuleCounts:
    """Build a rule that checks each row, skipping rows where the condition is null."""
    return count(is_violation), count_if(is_violation)


def _group_level_rule(is_violation: Column) -> RuleCounts:
    """Build a rule that checks an aggregate condition once per group."""
    return lit(1), is_violation.cast("int")


def _evaluate_rules_by_city(
    df: DataFrame, expected: DataFrame, has_value: Column, **rules: RuleCounts
) -> DataFrame:
    """Evaluate the rules per city and sum the counts, adding ``no_figures`` and ``lost_cities``.

    Both tables are scanned once and partially aggregated before the shuffle, so skew on city adds
    no cost.
    """
    rule_counts = (
        struct(checked.alias("checked"), faults.alias("faults")).alias(rule)
        for rule, (checked, faults) in rules.items()
    )
    counts_by_city = df.groupBy("city").agg(
        count_if(has_value).alias("figures"), *rule_counts
    )
    expected_cities = (
        expected.select("city").dropna().distinct().withColumn("is_expected", lit(True))
    )
    return _evaluate_rules(
        counts_by_city.join(expected_cities, "city", "full"),
        no_figures=_group_level_rule(count_if(col("figures") > 0) == 0),
        lost_cities=_row_level_rule(when(col("is_expected"), col("figures").isNull())),
        **{rule: (F.sum(f"{rule}.checked"), F.sum(f"{rule}.faults")) for rule in rules},
    )


def _check_duplicate_totals(df: DataFrame, *key_cols: str) -> DataFrame:
    counts_by_key = df.filter("is_cma_total").groupBy(*key_cols).count()
    return _evaluate_rules(
        counts_by_key, repeated_totals=_row_level_rule(col("count") > 1)
    )


def _evaluate_rules(df: DataFrame, **rules: RuleCounts) -> DataFrame:
    rule_structs = (
        struct(
            lit(rule).alias("rule"),
            zeroifnull(checked).cast("long").alias("checked"),
            zeroifnull(faults).cast("long").alias("faults"),
        )
        for rule, (checked, faults) in rules.items()
    )
    return df.agg(array(*rule_structs).alias("rules")).select(inline("rules"))
