"""Deduplication, revision tracking and data quality checks for observation releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from rentlens.domain import MARKET_KEY, METRICS, PLAUSIBLE_RANGES, RENT, VACANCY
from rentlens.functions.markets import first_reported, has_metric

FIGURE_KEY = [*MARKET_KEY, "survey_date"]

_RELEASE_ORDER = ("published_at", "obs_id")
_SECONDS_PER_DAY = 86_400


def as_releases(observations: DataFrame) -> DataFrame:
    """Convert observations to releases by initializing the ``versions`` count to 1."""
    return observations.withColumn("versions", lit(1).cast("long"))


def latest_releases(releases: DataFrame) -> DataFrame:
    """Deduplicate releases, keeping the latest record per market and survey date.

    The input may include earlier output of this function. Records are ordered by ``published_at``,
    with ties going to the highest ``obs_id``. The entire record is kept, including nulls, because
    a revision may withdraw a value.
    """
    value_columns = releases.drop(*FIGURE_KEY, *_RELEASE_ORDER, "versions").columns
    latest_record = F.max(struct(*_RELEASE_ORDER, *value_columns))
    return (
        releases.groupBy(*FIGURE_KEY)
        .agg(latest_record.alias("latest"), F.sum("versions").alias("versions"))
        .select(*FIGURE_KEY, "latest.*", "versions")
        .select(*releases.columns)
    )


def find_revised_figures(observations: DataFrame) -> DataFrame:
    """Find metrics whose latest value differs from the first reported value used by features."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            first_reported(col(metric)).cast("double").alias("first_value"),
            max_by(metric, struct(*_RELEASE_ORDER))
            .cast("double")
            .alias("latest_value"),
        )
        for metric in METRICS
    ]
    latest_value = col("latest_value")
    return (
        observations.groupBy(*FIGURE_KEY)
        .agg(count("*").alias("versions"), array(*metric_structs).alias("figures"))
        .select(*FIGURE_KEY, "versions", inline("figures"))
        .filter(~latest_value.eqNullSafe(col("first_value")))
        .withColumn(
            "change", when(latest_value.isNull(), "withdrawn").otherwise("revised")
        )
    )


def daily_quality(observations: DataFrame) -> DataFrame:
    """Count missing and out-of-range values per UTC release day, for zones and for city totals."""
    epoch_day = floor(unix_seconds("published_at") / _SECONDS_PER_DAY).cast("int")
    quality_checks = {
        "missing_vacancy": col(VACANCY).isNull(),
        "missing_rent": col(RENT).isNull(),
        "no_metric": ~has_metric(),
        "implausible_vacancy": ~col(VACANCY).between(*PLAUSIBLE_RANGES[VACANCY]),
        "implausible_rent": ~col(RENT).between(*PLAUSIBLE_RANGES[RENT]),
    }
    release_day = date_from_unix_date(epoch_day).alias("release_day")
    return observations.groupBy(release_day, "is_cma_total").agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
