"""Command-line interface with one subcommand per job. Run ``python -m rentlens --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentlens.domain import BEDROOM_TYPES, DEFAULT_EDITION, TOTAL, Edition
from rentlens.operators.audit import RULES, Tolerance
from rentlens.operators.forecasting import DEFAULT_FOLDS
from rentlens.plans import (
    analysis,
    dashboard,
    features,
    forecasting,
    ingest,
    publishing,
    quality,
    refresh,
    reports,
    warehouse,
)
from rentlens.plans.gates import audited, check_load
from rentlens.session import build_session
from rentlens.sources.catalog import DEFAULT_DATABASE
from rentlens.sources.database import Database, DatabaseWarehouse
from rentlens.sources.retention import DEFAULT_RETAINED_LOADS, expire_versions
from rentlens.sources.tables import (
    read_observations,
    read_provinces,
    table_path,
    write_table,
)
from rentlens.sources.warehouse import ParquetWarehouse, Warehouse
from rentlens.streaming.feeds import read_observation_stream
from rentlens.streaming.observations import (
    LatestObservations,
    PeriodChanges,
    QualityMonitor,
)
from rentlens.streaming.warehouse import start_warehouse_load
from rentlens.streaming.workbooks import start_workbook_ingest

_PLAN_MODULES = (
    analysis,
    dashboard,
    features,
    forecasting,
    ingest,
    publishing,
    quality,
    refresh,
    reports,
    warehouse,
)
_STREAM_NAMES = ("workbooks", "latest", "changes", "quality", "warehouse")

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is _list_queries:
        _list_queries()
        return
    args.edition = Edition(args.year)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    args.run(build_session(args.master), args)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``rentlens.plans`` functions that take ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _list_queries() -> None:
    """List the named queries and their descriptions."""
    for name, query in get_named_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest a delivery of workbooks into the observations table."""
    job = ingest.run_row_ingest if args.decoded else ingest.run_ingest
    path = table_path(args.output_dir, "observations")
    with audited(spark, "observations", path, args.audit, args.edition):
        job(spark, args.delivery, args.output_dir, args.edition, args.after)


def _build_features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from observations."""
    paths = args.observations, args.features
    with audited(spark, "features", args.features, args.audit, args.edition):
        features.run_features(
            spark, *paths, args.edition, growth_tightens=args.growth_tightens
        )


def _merge_features(spark: SparkSession, args: Arguments) -> None:
    """Merge a release of observations into a versioned feature table."""
    table = features.VersionedFeatures(spark, args.table, args.edition)
    table.merge(read_observations(spark, args.observations))


def _load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Insert new cities into the warehouse and overwrite its fact tables."""
    target = _get_warehouse(spark, args)
    provinces = read_provinces(spark, args.provinces)
    check_load(spark, args.observations, target, args.audit, args.edition)
    warehouse.run_load(spark, args.observations, target, args.quarantine, provinces)


def _load_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the warehouse's forecasts."""
    warehouse.run_forecast_load(
        spark, args.forecasts, _get_warehouse(spark, args), args.quarantine
    )


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query on the tables cities, vacancy_rates, avg_rents and forecasts."""
    ParquetWarehouse(spark, args.warehouse).register(DEFAULT_DATABASE)
    spark.catalog.setCurrentDatabase(DEFAULT_DATABASE)
    _write_or_show(spark.sql(args.statement), args)


def _show_history(spark: SparkSession, args: Arguments) -> None:
    """Show the size of every table in each retained warehouse load."""
    _write_or_show(
        warehouse.load_history(ParquetWarehouse(spark, args.warehouse)), args
    )


def _restore_load(spark: SparkSession, args: Arguments) -> None:
    """Roll back the fact tables to an earlier load."""
    ParquetWarehouse(spark, args.warehouse).restore(args.load)


def _expire_loads(spark: SparkSession, args: Arguments) -> None:
    """Expire all but the latest loads and print the directories that can be deleted."""
    for directory in expire_versions(
        ParquetWarehouse(spark, args.warehouse), args.keep
    ).reclaimable:
        print(directory)


def _run_forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast next October's rents from the feature table."""
    if args.zones:
        path = table_path(args.output_dir, "zone_forecasts")
        with audited(spark, "zone forecasts", path, args.audit, args.edition):
            forecasting.run_zone_forecast(
                spark, args.features, args.output_dir, args.edition
            )
        return
    path = table_path(args.output_dir, "city_forecasts")
    with audited(spark, "forecasts", path, args.audit, args.edition):
        forecasting.run_forecast(
            spark, args.features, args.output_dir, args.edition, args.folds
        )


def _train_model(spark: SparkSession, args: Arguments) -> None:
    """Train the rent model on the feature table and save it."""
    forecasting.run_training(spark, args.features, args.model, args.edition, args.folds)


def _score_model(spark: SparkSession, args: Arguments) -> None:
    """Forecast next October's rents with a saved model, without retraining."""
    with audited(spark, "forecasts", args.forecasts, args.audit, args.edition):
        forecasting.run_scoring(
            spark, args.features, args.model, args.forecasts, args.edition
        )


def _evaluate_model(spark: SparkSession, args: Arguments) -> None:
    """Print a saved model's metrics on held-out cities and its diagnostics, without retraining."""
    _show_tables(forecasting.assess_model(spark, args.features, args.model), args)


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Run ingest, features, load and forecast in order."""
    target = _get_warehouse(spark, args)
    provinces = read_provinces(spark, args.provinces)
    paths = args.delivery, args.output_dir
    refresh.run_refresh(
        spark, *paths, target, provinces, args.edition, args.start_at, args.audit
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write city features and forecasts as JSON for a web client."""
    publishing.run_publish(
        spark, args.features, args.forecasts, args.output_dir, args.edition
    )


def _show_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Print the dashboard tables for one bedroom type and the selected cities."""
    page = dashboard.dashboard_page(
        spark, args.features, args.forecasts, args.bedroom, args.city, args.edition
    )
    _show_tables(page, args)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Run a report on the warehouse."""
    _write_or_show(
        reports.REPORTS[args.name](_get_warehouse(spark, args).star(), args.edition),
        args,
    )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of tables."""
    query = get_named_queries()[args.name]
    options = (
        {"edition": args.edition}
        if "edition" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(spark, args.data_dir, **options), args)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table as files land in a directory."""
    output_dir = args.output_dir
    trigger_interval = args.every
    if args.job == "workbooks":
        start_workbook_ingest(
            spark,
            args.folder,
            output_dir,
            trigger_interval,
            args.files_per_batch,
            args.edition,
        ).awaitTermination()
        return
    stream_df = read_observation_stream(spark, args.folder, args.files_per_batch)
    if args.job == "latest":
        query = LatestObservations(spark, output_dir).start(stream_df, trigger_interval)
    elif args.job == "changes":
        query = PeriodChanges(spark, output_dir, args.edition).start(
            stream_df, trigger_interval
        )
    elif args.job == "quality":
        query = QualityMonitor(spark, output_dir).start(stream_df, trigger_interval)
    else:
        target = ParquetWarehouse(spark, output_dir)
        provinces = read_provinces(spark, args.provinces)
        query = start_warehouse_load(
            stream_df, target, provinces, trigger_interval, args.keep
        )
    query.awaitTermination()


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    if args.database:
        return DatabaseWarehouse(spark, Database.from_environment())
    return ParquetWarehouse(spark, args.warehouse or args.output_dir)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        write_table(df, args.output)
    else:
        df.show(args.rows, truncate=False)


def _show_tables(tables: Mapping[str, DataFrame], args: Arguments) -> None:
    for title, df in tables.items():
        print(title)
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rentlens", description="Rental-market analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--year",
        type=int,
        default=DEFAULT_EDITION.year,
        help="year of the current October",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for arg_name in arg_names:
            sub.add_argument(arg_name)
        return sub

    sub = add_command("ingest", _run_ingest, "delivery", "output_dir")
    sub.add_argument(
        "--decoded", action="store_true", help="the delivery is a table of sheet rows"
    )
    sub.add_argument(
        "--after", help="earlier observations, if elsewhere, whose ids to go on from"
    )
    _add_audit_option(sub)

    sub = add_command("features", _build_features, "observations", "features")
    sub.add_argument(
        "--growth-tightens",
        action="store_true",
        help="let fast rent growth raise tightness",
    )
    _add_audit_option(sub)

    add_command("merge-features", _merge_features, "observations", "table")

    sub = add_command("load", _load_warehouse, "observations", "quarantine")
    _add_audit_option(sub)
    _add_warehouse_options(sub)
    _add_provinces_option(sub)

    _add_warehouse_options(
        add_command("load-forecasts", _load_forecasts, "forecasts", "quarantine")
    )

    _add_result_options(add_command("sql", _run_sql, "warehouse", "statement"))

    _add_result_options(add_command("history", _show_history, "warehouse"))

    sub = add_command("restore", _restore_load, "warehouse")
    sub.add_argument("load", type=int, help="its number, as history shows it")

    sub = add_command("expire", _expire_loads, "warehouse")
    sub.add_argument(
        "--keep",
        type=int,
        default=DEFAULT_RETAINED_LOADS,
        help="loads that stay readable",
    )

    sub = add_command("forecast", _run_forecast, "features", "output_dir")
    sub.add_argument(
        "--folds", type=int, default=DEFAULT_FOLDS, help="groups of held-out cities"
    )
    sub.add_argument(
        "--zones", action="store_true", help="forecast zones instead of cities"
    )
    _add_audit_option(sub)

    sub = add_command("train", _train_model, "features", "model")
    sub.add_argument(
        "--folds", type=int, default=DEFAULT_FOLDS, help="0 to do without intervals"
    )

    sub = add_command("score", _score_model, "features", "model", "forecasts")
    _add_audit_option(sub)

    sub = add_command("assess", _evaluate_model, "features", "model")
    sub.add_argument("--rows", type=int, default=20, help="rows to print")

    sub = add_command("refresh", _run_refresh, "delivery", "output_dir")
    sub.add_argument("--start-at", choices=refresh.STAGES, default=refresh.STAGES[0])
    _add_audit_option(sub)
    _add_warehouse_options(sub, required=False)
    _add_provinces_option(sub)

    add_command("publish", _publish, "features", "forecasts", "output_dir")

    sub = add_command("dashboard", _show_dashboard, "features", "forecasts")
    sub.add_argument("--bedroom", choices=BEDROOM_TYPES, default=TOTAL)
    sub.add_argument(
        "--city", action="append", help="repeat for several; all cities if omitted"
    )
    sub.add_argument("--rows", type=int, default=20, help="rows to print")

    sub = add_command("report", _run_report)
    sub.add_argument("name", choices=reports.REPORTS)
    _add_warehouse_options(sub)
    _add_result_options(sub)

    add_command("queries", _list_queries)

    sub = add_command("query", _run_query)
    sub.add_argument("name", choices=sorted(get_named_queries()), metavar="name")
    sub.add_argument("data_dir")
    _add_result_options(sub)

    sub = add_command("stream", _stream)
    sub.add_argument("job", choices=_STREAM_NAMES)
    sub.add_argument("folder")
    sub.add_argument("output_dir")
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--keep", type=int, help="for the warehouse: expire all but so many batches"
    )
    _add_provinces_option(sub)
    return parser


def _add_warehouse_options(
    parser: argparse.ArgumentParser, *, required: bool = True
) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument("--warehouse", help="folder of a Parquet warehouse")
    group.add_argument(
        "--database",
        action="store_true",
        help="use the one named by DATABASE_URL or POSTGRES_*",
    )


def _add_audit_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--audit",
        type=_parse_tolerance,
        metavar="SHARE[,RULE=SHARE...]",
        help=f"publish nothing if a rule has a larger share of faults: {', '.join(RULES)}",
    )


def _parse_tolerance(text: str) -> Tolerance:
    default_limit, *overrides = text.split(",")
    try:
        parts = (override.partition("=") for override in overrides)
        return Tolerance(
            float(default_limit), {rule: float(limit) for rule, _, limit in parts}
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_provinces_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--provinces", help="table of (city, province); built in if omitted"
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write the result to this Parquet table")
    parser.add_argument("--rows", type=int, default=20, help="rows to print otherwise")
