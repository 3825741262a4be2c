"""Data quality checks. Each returns its results as a DataFrame and never fails the job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    isnan,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from rentlens.domain import (
    DEFAULT_EDITION,
    PLAUSIBLE_RANGES,
    RENT,
    SHEETS,
    VACANCY,
    Edition,
)
from rentlens.functions.markets import has_metric, is_headline
from rentlens.functions.text import strip_whitespace
from rentlens.operators.periods import RENT_GROWTH
from rentlens.schemas import FACT_KEY, MAX_TEXT_LENGTHS

# Quality flags, from most to least reliable.
GRADES = ("a", "b", "c", "d")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct cities in each named table."""
    counts = (
        df.agg(
            lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            count_distinct("city").alias("city_count"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def repeated_totals(observations: DataFrame, features: DataFrame) -> DataFrame:
    """Find keys that have more than one city total.

    A ``zone_count`` of 1 means a duplicated zone label; a higher count means conflicting labels.
    """

    def find_duplicates(df: DataFrame, dataset: str, *key: str) -> DataFrame:
        label_counts = df.filter("is_cma_total").groupBy(*key, "zone").count()
        return (
            label_counts.groupBy(lit(dataset).alias("dataset"), *key)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("zone_count"))
            .filter(col("row_count") > 1)
        )

    observation_dupes = find_duplicates(
        observations, "observations", "city", "survey_date", "bedroom_type"
    )
    feature_dupes = find_duplicates(features, "features", "city", "bedroom_type")
    return observation_dupes.unionByName(feature_dupes, allowMissingColumns=True)


def count_out_of_range(observations: DataFrame, features: DataFrame) -> DataFrame:
    """Count out-of-range city vacancy rates, city rents and market tightness scores."""
    city_totals = observations.filter("is_cma_total")
    checks = [
        _range_check("city_vacancy", city_totals, VACANCY, *PLAUSIBLE_RANGES[VACANCY]),
        _range_check("city_rent", city_totals, RENT, *PLAUSIBLE_RANGES[RENT]),
        _range_check("tightness", features, "market_tightness", 0, 1),
    ]
    passed = col("too_low") + col("too_high") == 0
    return reduce(DataFrame.unionByName, checks).withColumn("passed", passed)


def headline_columns(edition: Edition) -> list[str]:
    """Return the feature columns that should be non-null in every city's headline row."""
    return [
        *(period.column(RENT) for period in edition.periods),
        RENT_GROWTH,
        edition.current.column(VACANCY),
        "rent_growth_rank",
        "vacancy_rank",
    ]


def completeness(
    observations: DataFrame,
    features: DataFrame,
    expected_cities: DataFrame,
    edition: Edition = DEFAULT_EDITION,
) -> DataFrame:
    """Check that all cities, both survey dates and every city's headline metrics are present."""
    headline_null_checks = {
        f"null_{name}": (count_if(is_headline() & col(name).isNull()), 0)
        for name in headline_columns(edition)
    }
    city_dates = observations.groupBy("city", "survey_date").agg(
        F.count("*").alias("rows"), bool_or(has_metric()).alias("has_metric")
    )
    # A check's observed and expected values may come from different tables.
    partial_results = [
        _evaluate_checks(expected_cities, cities=(None, F.count("*"))),
        _evaluate_checks(
            city_dates,
            cities=(count_distinct("city"), None),
            survey_dates=(count_distinct("survey_date"), len(edition.periods)),
            any_metric=(count_if("has_metric") > 0, 1),
            feature_rows=(
                None,
                floor(zeroifnull(F.sum("rows")) / len(edition.periods)),
            ),
        ),
        _evaluate_checks(
            features, feature_rows=(F.count("*"), None), **headline_null_checks
        ),
    ]
    return (
        reduce(DataFrame.unionByName, partial_results)
        .groupBy("check_name")
        .agg(F.max("observed").alias("observed"), F.max("expected").alias("expected"))
        .withColumn("passed", col("observed") == col("expected"))
    )


def count_invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Count forecasts with missing values or invalid intervals, per date and bedroom type."""
    predicted, lower, upper = map(col, ("predicted_rent", "lower_ci", "upper_ci"))
    violations = {
        "incomplete": predicted.isNull() | lower.isNull() | upper.isNull(),
        "not_positive": predicted <= 0,
        "below_lower": predicted < lower,
        "above_upper": predicted > upper,
        "bad_width": upper <= lower,
    }
    counts = forecasts.groupBy("forecast_date", "bedroom_type").agg(
        F.count("*").alias("row_count"),
        count_distinct("city").alias("city_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return counts.withColumn("passed", greatest(*violations) == 0)


def check_fact_integrity(
    cities: DataFrame, vacancy_rates: DataFrame, avg_rents: DataFrame
) -> DataFrame:
    """Count rows per fact table that violate column limits or that joins would drop or fan out.

    Pass the facts as stored, with NaN preserved. Both tables are aggregated together, first by
    natural key and then by city, so finding unmatched and duplicate rows needs no join between them.
    """
    tables = {"vacancy_rates": (vacancy_rates, VACANCY), "avg_rents": (avg_rents, RENT)}
    all_facts = reduce(
        DataFrame.unionByName,
        (
            facts.select(
                *FACT_KEY, lit(name).alias("fact_table"), isnan(metric).alias("nan")
            )
            for name, (facts, metric) in tables.items()
        ),
    )
    counts_by_table = [
        struct(
            lit(name).alias("fact_table"),
            count_if(col("fact_table") == name).alias("rows"),
            count_if((col("fact_table") == name) & col("nan")).alias("nan_rows"),
        )
        for name in tables
    ]
    per_key = (
        all_facts.groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("rows_in_both"), array(*counts_by_table).alias("shares")
        )
        .select(*FACT_KEY, "rows_in_both", inline("shares"))
    )

    row_count = col("rows")
    keys_not_null = col("zone").isNotNull() & col("bedroom_type").isNotNull()
    zone_too_long, type_too_long = (
        length(name) > MAX_TEXT_LENGTHS[name] for name in ("zone", "bedroom_type")
    )
    count_exprs = {
        "row_count": row_count,
        "null_keys": when(~keys_not_null, row_count),
        "overlong": when(zone_too_long | type_too_long, row_count),
        "surplus": when(keys_not_null & (row_count > 1), row_count - 1),
        "unpaired": when(keys_not_null & (row_count == col("rows_in_both")), row_count),
        "nan_values": col("nan_rows"),
    }
    per_city = (
        per_key.groupBy("city_id", "fact_table")
        .agg(*(F.sum(count).alias(name) for name, count in count_exprs.items()))
        .join(cities.select("id"), col("city_id") == col("id"), "left")
        .withColumn("orphans", when(col("id").isNull(), col("row_count")))
    )

    def sum_counts(table_name: str) -> Column:
        row_count_col, *violation_cols = count_exprs
        sums = (
            zeroifnull(F.sum(when(col("fact_table") == table_name, col(name)))).alias(
                name
            )
            for name in (row_count_col, "orphans", *violation_cols)
        )
        return struct(lit(table_name).alias("fact_table"), *sums)

    return per_city.agg(array(*map(sum_counts, tables)).alias("totals")).select(
        inline("totals")
    )


def suppression_profile(observations: DataFrame) -> DataFrame:
    """Compute the share of vacancy and rent values that are suppressed or in each quality grade."""
    group_cols = ["is_cma_total", "survey_date", "bedroom_type"]
    metric_flags = [
        struct(
            lit(sheet.metric).alias("metric"),
            col(sheet.metric).isNull().alias("suppressed"),
            col(sheet.quality).alias("flag"),
        )
        for sheet in SHEETS
        if sheet.quality
    ]
    # Flags have low cardinality, so aggregate first and normalize afterwards.
    flagged = observations.select(*group_cols, inline(array(*metric_flags)))
    flag = F.lower(strip_whitespace(col("flag")))
    grade = when(col("suppressed"), "suppressed").when(flag.isin(*GRADES), flag)
    grade_counts = (
        flagged.groupBy(*flagged.columns)
        .count()
        .groupBy("metric", *group_cols, grade.otherwise("ungraded").alias("grade"))
        .agg(F.sum("count").alias("row_count"))
    )
    group_total = F.sum("row_count").over(Window.partitionBy("metric", *group_cols))
    return grade_counts.withColumn("share", col("row_count") / group_total)


def _range_check(
    name: str, df: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    return df.agg(
        lit(name).alias("check_name"),
        F.count(column).alias("checked"),
        count_if(col(column) < low).alias("too_low"),
        count_if(col(column) > high).alias("too_high"),
        F.min(column).alias("lowest"),
        F.max(column).alias("highest"),
    )


def _evaluate_checks(
    df: DataFrame, **checks: tuple[Column | None, Column | int | None]
) -> DataFrame:
    check_structs = (
        struct(
            lit(name).alias("check_name"),
            lit(observed).cast("long").alias("observed"),
            lit(expected).cast("long").alias("expected"),
        )
        for name, (observed, expected) in checks.items()
    )
    return df.agg(array(*check_structs).alias("checks")).select(inline("checks"))
