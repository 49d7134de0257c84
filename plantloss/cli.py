"""The command line: ``python -m plantloss COMMAND --help`` describes each command."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from plantloss import queries
from plantloss.config import Settings
from plantloss.operators import cascade
from plantloss.plans import (
    batch_analysis,
    cleaning,
    dashboard,
    exports,
    ingest,
    management_report,
    report_pack,
    star_schema,
)
from plantloss.plans.corrections import ProductionStore
from plantloss.plans.deliveries import DeliveryStore
from plantloss.plans.rescoring import ScoreStore
from plantloss.plans.restatement import MonthlyLedger
from plantloss.schemas import TABLE_SCHEMAS, SchemaError
from plantloss.session import get_session
from plantloss.sources import csv_files, files
from plantloss.sources.outputs import write_table
from plantloss.sources.pinned_settings import SettingsConflict
from plantloss.sources.tables import read_runs, read_table, stream_table, table_path
from plantloss.streaming.events import CascadeAlerts
from plantloss.streaming.messages import (
    CascadeTotals,
    CurrentRuns,
    MessageLog,
    RejectionAlerts,
)
from plantloss.streaming.production import (
    BreakdownEpisodes,
    DailyLeakage,
    PriorityScores,
    SlidingDowntime,
)

# Each live table and the input table that feeds it.
_STREAMS = {
    "message-log": (MessageLog, "production_feed"),
    "current-runs": (CurrentRuns, "production_feed"),
    "cascade-totals": (CascadeTotals, "production_feed"),
    "rejection-alerts": (RejectionAlerts, "production_feed"),
    "priority-scores": (PriorityScores, "fact_production"),
    "daily-leakage": (DailyLeakage, "fact_production"),
    "sliding-downtime": (SlidingDowntime, "fact_production"),
    "breakdown-episodes": (BreakdownEpisodes, "fact_production"),
    "cascade-alerts": (CascadeAlerts, "loss_events"),
}

_LOCATIONS = {
    "data": "the folder of input tables",
    "source": "the production file or folder to read",
    "cascade": "the folder of an exported cascade table",
    "output": "where to write; the job's earlier output there is replaced",
    "store": "the folder in which the table and its progress are kept between runs",
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        for name, query in queries.catalog().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = get_session()
    try:
        _check_inputs_not_overwritten(spark, options)
        options.handler(spark, options).show(options.rows, truncate=40)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        SchemaError,
        SettingsConflict,
    ) as fault:
        parser.exit(1, f"{parser.prog}: {fault}\n")


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one ready-made query, and store its result if asked to."""
    result = queries.catalog()[options.name](spark, options.data)
    if options.output is None:
        return result
    if options.format == "parquet":
        return write_table(result, options.output)
    csv_files.write_csv(result, options.output)
    return csv_files.read_csv(spark, options.output, result.schema)


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load raw CSV files into a production table, and count the lines put in quarantine."""
    return (
        ingest.load_files(spark, options.source, options.output)
        .rejected.groupBy("reason", "bad_column")
        .count()
    )


def _deliver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the new lines of raw CSV files to a store, keeping all earlier ids. Altered files are listed first."""
    return (
        DeliveryStore(spark, options.store)
        .add_files(options.source)
        .orderBy("status", "file_name")
    )


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Unify labels, set double-booked and inconsistent runs aside, and store the clean production table."""
    cleaning.clean(spark, options.data, options.output, options.settings.rates)
    return cleaning.read_summary(spark, options.output)


def _analyse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute leakage, priority, cascade and what-if savings, and write them with a summary."""
    return batch_analysis.run(
        spark, options.source, options.output, options.format, options.settings
    )


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the production or cascade table as CSV, or the enriched table as Parquet."""
    runs = read_runs(spark, options.data)
    if options.table == "production":
        return exports.export_production(runs, options.output)
    export = (
        exports.export_cascade
        if options.table == "cascade"
        else exports.export_enriched
    )
    return export(runs, options.output, options.settings)


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the tables behind the dashboard pages."""
    return dashboard.refresh(
        read_runs(spark, options.data),
        options.cascade,
        options.output,
        options.settings,
    )


def _dashboard_from_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the quarantine, the cascade table and the dashboard's tables straight from raw CSV files."""
    return dashboard.refresh_from_files(
        spark, options.source, options.output, options.settings
    )


def _management_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the figures that managers read as rupee and percent text."""
    return management_report.publish(
        read_runs(spark, options.data), options.output, options.settings
    )


def _machine(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show one machine's cascade totals or records."""
    if (impacts := csv_files.read_cascade(spark, options.cascade)) is None:
        raise FileNotFoundError(f"{options.cascade} holds no finished cascade table")
    return (cascade.machine_records if options.records else cascade.machine_breakdown)(
        impacts, options.machine_id
    )


def _reports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the ten cost and variance reports."""
    return report_pack.run(spark, options.data, options.output, options.settings.rates)


def _star(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the fact and its dimensions as tables of a database."""
    return star_schema.load(spark, options.data, options.output, options.database)


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply the feed to stored runs, scores or months. A new store starts from the fact table."""
    stores = {
        "runs": ProductionStore(spark, options.store),
        "scores": ScoreStore(spark, options.store, options.settings),
        "months": MonthlyLedger(spark, options.store, options.settings.rates),
    }
    store = stores[options.table]
    if not store.exists():
        store.load(read_runs(spark, options.data))
    return store.apply(read_table(spark, options.data, "production_feed"))


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Bring a live table up to date, or keep it so."""
    live_table, source = _STREAMS[options.table]
    table = live_table(spark, options.store, options.settings)
    if isinstance(table, RejectionAlerts) and not table.limits.exists():
        table.learn_limits(read_runs(spark, options.data))
    table.start(
        stream_table(spark, options.data, source, options.files_per_batch),
        options.every,
    ).awaitTermination()
    return table.read()


def _check_inputs_not_overwritten(spark: SparkSession, options: Namespace) -> None:
    """A loaded production table is an earlier output too, but must not make way for a result read from it."""
    data_dir = getattr(options, "data", None)
    output = getattr(options, "output", None)
    if data_dir and output:
        inputs = {
            files.qualify_path(spark, table_path(data_dir, name))
            for name in TABLE_SCHEMAS
        }
        if files.qualify_path(spark, output) in inputs:
            raise FileExistsError(f"not replacing {output}: it is an input table")


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as fault:
        raise argparse.ArgumentTypeError(str(fault)) from fault


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plantloss",
        description="Find where a manufacturing operation loses money.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")

    def add(
        handler: Callable[[SparkSession, Namespace], DataFrame],
        *locations: str,
        settings: bool = False,
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        if settings:
            command.add_argument(
                "--settings",
                type=_read_settings,
                default=Settings(),
                help="a JSON file of settings",
            )
        command.add_argument(
            "--rows", type=int, default=60, help="how many result rows to show"
        )
        return command

    query = add(_query, "data")
    query.add_argument(
        "name",
        choices=queries.catalog(),
        metavar="NAME",
        help="as shown by the list command",
    )
    query.add_argument("--output", help=_LOCATIONS["output"])
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    add(_ingest, "source", "output")
    add(_deliver, "source", "store")
    add(_clean, "data", "output", settings=True)
    analyse = add(_analyse, "source", "output", settings=True)
    analyse.add_argument(
        "--format",
        choices=ingest.INPUT_FORMATS,
        default="parquet",
        help="raw-csv has no ids",
    )
    add(_export, "data", "output", settings=True).add_argument(
        "table", choices=["production", "cascade", "enriched"]
    )
    add(_dashboard, "data", "cascade", "output", settings=True)
    add(_dashboard_from_csv, "source", "output", settings=True)
    add(_management_report, "data", "output", settings=True)
    machine = add(_machine, "cascade")
    machine.add_argument("machine_id", type=int)
    machine.add_argument(
        "--records", action="store_true", help="show each run instead of the totals"
    )
    add(_reports, "data", "output", settings=True)
    add(_star, "data", "output").add_argument("--database", default="production")
    add(_merge, "data", "store", settings=True).add_argument(
        "table", choices=["runs", "scores", "months"]
    )
    stream = add(_stream, "data", "store", settings=True)
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--every",
        help="keep running and look for new files at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )
    return parser
