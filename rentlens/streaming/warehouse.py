"""Load the star schema continuously."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators import star
from rentlens.plans.warehouse import new_cities
from rentlens.sources.numbered import NumberedPartitions
from rentlens.sources.retention import expire_versions
from rentlens.sources.scratch import materialize
from rentlens.sources.warehouse import ParquetWarehouse
from rentlens.streaming.feeds import start_foreach_batch


def start_warehouse_load(
    observations: DataFrame,
    warehouse: ParquetWarehouse,
    provinces: DataFrame,
    trigger_interval: str | None = None,
    versions_to_keep: int | None = None,
) -> StreamingQuery:
    """Add cities as they first appear and append their facts, quarantining overlong rows.

    Each batch's cities and facts are audited and published as one version along with the batch ID,
    so replaying a batch after a restart is idempotent. The stream fails if the warehouse rejects
    a batch. If ``versions_to_keep`` is set, versions beyond that count expire after each batch.
    """
    spark = warehouse.spark
    quarantine_path = warehouse.path("quarantine")
    warehouse.create_tables()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.versions.current().batch == batch_id:
            return
        valid_df, overlong_df = star.split_overlong(materialize(batch_df))
        NumberedPartitions(spark, quarantine_path, "batch", overlong_df.schema).write(
            overlong_df, batch_id
        )
        cities_df = warehouse.read("cities")
        new_cities_df, cities_added = new_cities(cities_df, valid_df, provinces)
        facts = star.observation_facts(valid_df, cities_df.unionByName(new_cities_df))
        warehouse.replace(
            {},
            {**facts, "cities": new_cities_df} if cities_added else facts,
            batch=batch_id,
        )
        if versions_to_keep is not None:
            expire_versions(warehouse, versions_to_keep)

    return start_foreach_batch(
        observations, load_batch, warehouse.root, trigger_interval
    )


def get_load_progress(
    warehouse: ParquetWarehouse, initial_cities: DataFrame
) -> DataFrame:
    """Return fact totals for each stored city, flagging cities not in ``initial_cities`` as new."""
    existing_df = initial_cities.select(
        col("id").alias("city_id"), lit(False).alias("is_new")
    )
    return (
        star.city_checksums(warehouse.star())
        .join(existing_df, "city_id", "left")
        .fillna(True, ["is_new"])
        .select(
            "city",
            "city_id",
            "province",
            "is_new",
            "vacancy_facts",
            "rent_facts",
            "rent_sum",
        )
    )
