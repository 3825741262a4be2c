"""Tables maintained incrementally from a stream of observations.

``start`` returns the running query and ``read`` returns the table as of the last completed batch.
Table contents are independent of arrival order, batch sizes and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, MARKET_KEY, Edition
from rentlens.operators import periods, releases
from rentlens.sources.numbered import NumberedPartitions
from rentlens.sources.tables import create_literal_df
from rentlens.streaming.feeds import start_foreach_batch
from rentlens.streaming.keyed_table import KeyedTable


class LatestObservations:
    """The latest release of each observation, with the number of ``versions`` seen so far."""

    def __init__(self, spark: SparkSession, path: str):
        schema = releases.as_releases(_empty_observations(spark)).schema
        self.path = path
        self.table = KeyedTable(
            spark, path, schema, releases.latest_releases, releases.FIGURE_KEY
        )

    def start(
        self, observations: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        releases_df = releases.as_releases(observations)
        return start_foreach_batch(
            releases_df, self.table.upsert, self.path, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *schemas.PUBLISHED_COLUMNS, "obs_id", "versions"
        )


class PeriodChanges:
    """Each market's two periods and year-over-year changes, matching ``periods.period_changes``."""

    def __init__(
        self, spark: SparkSession, path: str, edition: Edition = DEFAULT_EDITION
    ):
        self.path = path
        self.edition = edition
        schema = self._combine(
            periods.period_values(_empty_observations(spark), edition)
        ).schema
        self.table = KeyedTable(spark, path, schema, self._combine, MARKET_KEY)

    def start(
        self, observations: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        periods_df = periods.period_values(observations, self.edition)
        return start_foreach_batch(
            periods_df, self.table.upsert, self.path, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*periods.source_columns(self.edition).values())

    def _combine(self, periods_df: DataFrame) -> DataFrame:
        combined_df = periods.combine_period_values(periods_df, self.edition)
        return periods.with_yearly_changes(combined_df, self.edition)


class QualityMonitor:
    """Counts of missing and implausible values per release date.

    The counts are held in Spark's streaming state. State grows by only two rows per day, so no
    watermark is needed, and late rows always count toward their own release date.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = releases.daily_quality(_empty_observations(spark)).schema
        self.path = path
        self.versions = NumberedPartitions(spark, path, "batch", schema)

    def start(
        self, observations: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        counts_df = releases.daily_quality(observations)
        return start_foreach_batch(
            counts_df, self.versions.write, self.path, trigger_interval, "complete"
        )

    def read(self) -> DataFrame:
        return self.versions.read_latest()


def _empty_observations(spark: SparkSession) -> DataFrame:
    """Return an empty observations DataFrame, used to derive each operator's output schema."""
    return create_literal_df(spark, [], schemas.OBSERVATIONS)
