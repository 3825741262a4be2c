"""Validate the warehouse's UNIQUE and NOT NULL constraints on staged rows before publishing."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rentlens.schemas import REQUIRED_COLUMNS, UNIQUE_COLUMNS, WAREHOUSE


@dataclass(frozen=True)
class AuditResult:
    """Constraint check results for the ``rows`` staged for a table.

    ``incomplete_rows`` have a null in a required column. ``clashing_rows`` share a unique key with
    another staged or existing row. ``broken_rules`` maps each violated constraint to its row count.
    """

    table: str
    rows: int
    incomplete_rows: int
    clashing_rows: int
    broken_rules: Mapping[str, int]


class ConstraintViolationError(ValueError):
    """Raised when a write violates a constraint on any table. No table is modified."""

    def __init__(self, audits: Iterable[AuditResult]):
        self.audits = {audit.table: audit for audit in audits}
        violations = (
            f"{audit.table}.{rule} ({count} of {audit.rows} rows)"
            for audit in self.audits.values()
            for rule, count in audit.broken_rules.items()
        )
        super().__init__(f"The warehouse refused a write: {'; '.join(violations)}")


def required_columns(table: str) -> list[str]:
    return [name for name in WAREHOUSE[table].names if name in REQUIRED_COLUMNS]


def unique_columns(table: str) -> list[str]:
    return [name for name in WAREHOUSE[table].names if name in UNIQUE_COLUMNS]


def null_count_exprs(table: str) -> list[Column]:
    """Return the null count aggregates that ``audit`` needs, to be observed during the write."""
    null_checks = {name: col(name).isNull() for name in required_columns(table)}
    null_checks["incomplete_rows"] = reduce(or_, null_checks.values())
    return [count_if(is_null).alias(name) for name, is_null in null_checks.items()]


def audit(
    table: str,
    staged_df: DataFrame,
    metrics: Mapping[str, int],
    existing_df: DataFrame | None = None,
) -> AuditResult:
    """Check staged rows for nulls and duplicate keys, including conflicts with existing rows.

    ``metrics`` holds the ``rows`` count and ``null_count_exprs`` values observed during the write.
    Only key columns are read. Violations involving only existing rows are ignored.
    """
    duplicate_keys = {
        name: _find_duplicate_keys(name, staged_df, existing_df)
        for name in unique_columns(table)
    }
    count_dfs = (
        df.agg(lit(name), F.sum("drafted")) for name, df in duplicate_keys.items()
    )
    duplicate_counts = {
        name: count
        for name, count in reduce(DataFrame.union, count_dfs).collect()
        if count
    }
    duplicate_row_count = sum(duplicate_counts.values())
    if len(duplicate_counts) > 1:
        unique_df = reduce(
            lambda df, key: df.join(duplicate_keys[key], key, "left_anti"),
            duplicate_counts,
            staged_df,
        )
        duplicate_row_count = metrics["rows"] - unique_df.count()
    counts_by_rule = {
        f"{name} must not be null": metrics[name] for name in required_columns(table)
    }
    counts_by_rule |= {
        f"{name} must be unique": count for name, count in duplicate_counts.items()
    }
    violations = {rule: count for rule, count in counts_by_rule.items() if count}
    return AuditResult(
        table,
        metrics["rows"],
        metrics["incomplete_rows"],
        duplicate_row_count,
        violations,
    )


def _find_duplicate_keys(
    key: str, staged_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return duplicate key values, with the number of staged rows for each in ``drafted``."""
    keys_df = staged_df.select(key, lit(1).alias("drafted"))
    if existing_df is not None:
        # IDs mostly increase between writes, so a min/max filter lets the scan skip nearly all files.
        min_key, max_key = staged_df.agg(F.min(key), F.max(key)).first()
        in_range_df = existing_df.filter(col(key).between(min_key, max_key))
        keys_df = keys_df.union(in_range_df.select(key, lit(0)))
    return (
        keys_df.dropna()
        .groupBy(key)
        .agg(F.count("*").alias("rows"), F.sum("drafted").alias("drafted"))
        .filter(col("rows") > 1)
    )
