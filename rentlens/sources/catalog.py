"""Register the tables of a Parquet warehouse as views in the Spark catalog.

Each view selects from a shared view, ``all_tables``, which unions the segments of the current
version. Altering it switches all four views atomically, so no query joins new vacancies to stale
rents. Spark prunes the other tables' branches, so the union adds no extra scans.
"""

import re

from pyspark.sql import SparkSession

from rentlens.schemas import WAREHOUSE
from rentlens.sources import files
from rentlens.sources.constraints import required_columns, unique_columns
from rentlens.sources.segments import Segments
from rentlens.sources.versions import Version

DEFAULT_DATABASE = "rentlens"

_UNION_VIEW = "all_tables"
_COLUMN_TYPES = {
    field.name: field.dataType for schema in WAREHOUSE.values() for field in schema
}

# Maps each database registered by this process to its warehouse root path.
_registered_views: dict[str, str] = {}


def register(segments: Segments, version: Version, database: str) -> None:
    """Create or replace the four views in a database, with constraints as table properties."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain name for a database")
    sql = segments.spark.sql
    sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    sql(
        f"CREATE OR REPLACE VIEW {database}.{_UNION_VIEW} AS {_build_union_sql(segments, version)}"
    )
    for table, schema in WAREHOUSE.items():
        required = ",".join(required_columns(table))
        unique = ",".join(unique_columns(table))
        sql(
            f"CREATE OR REPLACE VIEW {database}.{table} "
            f"TBLPROPERTIES ('required' = '{required}', 'unique' = '{unique}') AS "
            f"SELECT {', '.join(schema.names)} FROM {database}.{_UNION_VIEW} WHERE source = '{table}'"
        )
    _registered_views[database.lower()] = files.qualify_path(
        segments.spark, segments.root
    )


def refresh_views(segments: Segments, version: Version) -> None:
    """Point all registered views of this warehouse at a new version."""
    spark = segments.spark
    root = files.qualify_path(segments.spark, segments.root)
    for database, registered_root in list(_registered_views.items()):
        if registered_root == root and spark.catalog.tableExists(
            f"{database}.{_UNION_VIEW}"
        ):
            spark.sql(
                f"ALTER VIEW {database}.{_UNION_VIEW} AS {_build_union_sql(segments, version)}"
            )


def get_non_nullable_columns(spark: SparkSession, name: str) -> list[str]:
    """Return the NOT NULL columns listed in a registered view's table properties."""
    properties = dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}).collect()
    )
    return properties["required"].split(",")


def _build_union_sql(segments: Segments, version: Version) -> str:
    def build_select(table: str, table_columns: list[str]) -> str:
        select_exprs = (
            (
                name
                if name in table_columns
                else f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
            )
            for name, data_type in _COLUMN_TYPES.items()
        )
        return f"SELECT '{table}' AS source, {', '.join(select_exprs)}"

    branches = [
        f"{build_select(table, WAREHOUSE[table].names)} FROM {segments.source(segment)}"
        for table, table_segments in version.tables.items()
        for segment in table_segments
    ]
    return " UNION ALL ".join(branches) or f"{build_select('', [])} WHERE false"
