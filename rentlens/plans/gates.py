"""Write-audit-publish: replace a job's outputs only if its table passes data quality checks."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.operators import audit
from rentlens.operators.audit import RULES, Tolerance
from rentlens.sources import staging
from rentlens.sources.tables import read_observations, read_table, with_finite_figures
from rentlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class DataQualityError(ValueError):
    """Raised when a table's violations exceed the tolerance, leaving the job's outputs unchanged.

    ``broken_rules`` maps each failed rule to its violation count.
    """

    def __init__(self, dataset: str, failures: Sequence[Row]):
        self.broken_rules = {failure.rule: failure.faults for failure in failures}
        reasons = (
            f"{RULES[failure.rule]} ({failure.rule}, {failure.faults} of {failure.checked})"
            for failure in failures
        )
        super().__init__(f"The new {dataset} were not published: {'; '.join(reasons)}")


@contextmanager
def audited(
    spark: SparkSession,
    dataset: str,
    path: str,
    tolerance: Tolerance | None,
    edition: Edition = DEFAULT_EDITION,
) -> Iterator[None]:
    """Publish the writes made in this block only if the table at ``path`` passes its audit.

    ``dataset`` is observations, features, forecasts or zone forecasts. The audit reads back the
    staged table and expects it to cover the cities in the table it replaces. The audit is skipped
    if ``tolerance`` is None.
    """
    schema, audit_fn = {
        "observations": (
            schemas.OBSERVATIONS,
            partial(audit.audit_observations, edition=edition),
        ),
        "features": (
            schemas.features(edition),
            partial(audit.audit_features, edition=edition),
        ),
        "forecasts": (schemas.FORECASTS, audit.audit_forecasts),
        "zone forecasts": (schemas.zone_forecasts(edition), audit.audit_zone_forecasts),
    }[dataset]
    if tolerance is None:
        yield
        return
    previous = read_table(spark, path, schema, optional=True)
    with staging.together(spark):
        yield
        staged = with_finite_figures(read_table(spark, path, schema))
        _enforce_tolerance(dataset, audit_fn(staged, previous), tolerance)


def check_load(
    spark: SparkSession,
    observations_path: str,
    warehouse: Warehouse,
    tolerance: Tolerance | None,
    edition: Edition = DEFAULT_EDITION,
) -> None:
    """Audit stored observations before a warehouse load, raising ``DataQualityError`` on failure.

    A load overwrites all existing facts, so a partial delivery would drop entire cities from every
    report. The audit is skipped if ``tolerance`` is None.
    """
    if tolerance is None:
        return
    observations = read_observations(spark, observations_path)
    warehouse.create_tables()
    _enforce_tolerance(
        "facts", audit.audit_load(observations, warehouse.star(), edition), tolerance
    )


def _enforce_tolerance(
    dataset: str, violation_counts: DataFrame, tolerance: Tolerance
) -> None:
    results = tolerance.judge(violation_counts).collect()
    if failures := [result for result in results if not result.passed]:
        raise DataQualityError(dataset, failures)
    tolerated = {result.rule: result.faults for result in results if result.faults}
    log.info(
        "The %s passed their audit; faults tolerated: %s", dataset, tolerated or "none"
    )
