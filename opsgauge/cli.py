"""Command-line interface. See ``python -m opsgauge --help``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from opsgauge.catalog import LAYER_PACKAGES, discover_queries
from opsgauge.dashboard.history import backfill_history
from opsgauge.dashboard.reads import READS, INTEGER_ARGUMENTS, execute_read
from opsgauge.dashboard.summary import domain_scorecard, publish_summary
from opsgauge.gold.status import table_readiness
from opsgauge.plans.daily import run_daily
from opsgauge.plans.families import CORE_TABLES, FAMILIES, Family
from opsgauge.plans.layers import ArchiveLayers, Layers, StoredLayers
from opsgauge.plans.refresh import StepFailed, refresh, row_counts
from opsgauge.session import build_session, run_concurrently
from opsgauge.settings import Settings
from opsgauge.silver.steps import SILVER_STEPS, Scope
from opsgauge.sources.archive import Archive
from opsgauge.sources.drift import (
    field_profile,
    has_evolving_schema,
    land_with_schema_evolution,
    read_widened,
)
from opsgauge.sources.files import Deliveries
from opsgauge.sources.tables import TableNotFound
from opsgauge.sources.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse
from opsgauge.streaming.alarm_bursts import keep_alarm_bursts
from opsgauge.streaming.app_health import keep_app_health_hourly
from opsgauge.streaming.employee_requests import start_employee_request_stream
from opsgauge.streaming.endpoint_state import keep_endpoint_state
from opsgauge.streaming.feed_lines import land_feed_lines
from opsgauge.streaming.runner import FileStream
from opsgauge.streaming.segment_loss import keep_segment_loss_alerts
from opsgauge.workforce.store import apply_requests

log = logging.getLogger("opsgauge")

FEED_STREAMS = {
    "feed-lines": land_feed_lines,
    "app-health": keep_app_health_hourly,
    "segment-loss": keep_segment_loss_alerts,
    "endpoint-state": keep_endpoint_state,
    "alarm-bursts": keep_alarm_bursts,
}


@dataclass(frozen=True)
class CommandRunner:
    """Run CLI subcommands. Each command method returns an exit code, and its docstring is the ``--help`` text."""

    spark: SparkSession
    args: argparse.Namespace
    settings: Settings
    file_keys: dict[str, dict[str, str]]

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def family(self) -> Family:
        family = FAMILIES[self.args.family]
        return replace(
            family,
            feeds=[
                replace(f, file_keys=self.file_keys.get(f.name, {}))
                for f in family.feeds
            ],
        )

    @property
    def layers(self) -> Layers:
        if self.args.root:
            return StoredLayers(self.spark, self.args.root, self.settings)
        return ArchiveLayers(self.spark, self.args.archive, self.settings)

    def refresh(self) -> int:
        """Carry a family's daily files through bronze and silver to gold."""
        args = self.args
        warehouse = refresh(
            self.spark,
            self.family,
            args.raw,
            args.warehouse,
            self.settings,
            batch_dates=args.dates,
            feeds=args.feeds,
            stages=args.stages,
            scope=args.scope or Scope.STANDARD,
            extra_tables=args.extra_tables,
        )
        return self._show(row_counts(warehouse))

    def daily(self) -> int:
        """Load new and corrected days into a filled warehouse, and show what was rewritten."""
        report = run_daily(
            self.warehouse, self.family, self.args.raw, self.settings, self.args.dates
        )
        return self._show(
            report.filter("rewritten").orderBy("layer", "table_name", "batch_date")
        )

    def explore(self) -> int:
        """Land a JSON feed that has no declared schema, show its fields and suggest a schema."""
        deliveries = Deliveries.find(
            self.spark, self.args.raw, self.args.feed, self.args.dates
        )
        table = self.warehouse.table(BRONZE, self.args.feed)
        land_with_schema_evolution(deliveries, table, self.settings.as_of)
        if deliveries.paths:
            lineage_cols = deliveries.lines(self.settings.as_of).drop("line").columns
            print(
                deliveries.inferred_records(self.settings.as_of)
                .drop(*lineage_cols)
                .schema.toDDL()
            )
        return self._show(field_profile(table.read()).orderBy("field"))

    def replay(self) -> int:
        """Write a family's feeds from a Parquet archive as daily files."""
        archive = Archive(self.spark, self.args.archive)
        run_concurrently(
            self.spark,
            lambda feed: archive.replay(feed, self.args.raw),
            FAMILIES[self.args.family].feeds,
        )
        return 0

    def check(self) -> int:
        """Check that the eight gold tables can be read; the exit status is 1 if not."""
        self.warehouse.register(GOLD, self.args.prefix)
        readiness = table_readiness(self.spark, CORE_TABLES, self.args.prefix)
        self._show(readiness)
        return 0 if readiness.first().all_ready else 1

    def dashboard(self) -> int:
        """Store the dashboard document and show the scorecard."""
        publish_summary(self.warehouse, self.settings)
        gold_tables = {name: self.warehouse.read(GOLD, name) for name in CORE_TABLES}
        return self._show(domain_scorecard(self.spark, gold_tables, self.settings))

    def query(self) -> int:
        """Answer a dashboard question or run an analysis by name."""
        args = self.args
        result = discover_queries(LAYER_PACKAGES)[args.name](self.spark, self.layers)
        if not args.out:
            return self._show(result)
        result.write.parquet(args.out)
        return 0

    def read(self) -> int:
        """Ask the stored tables for one trend, page, list, employee or search."""
        pairs = (argument.split("=", 1) for argument in self.args.arguments)
        kwargs = {
            name: int(value) if name in INTEGER_ARGUMENTS else value
            for name, value in pairs
        }
        return self._show(
            execute_read(self.warehouse, self.settings, self.args.kind, **kwargs)
        )

    def history(self) -> int:
        """Backfill the history of the dashboard's indicators for a range of days."""
        kpi_history = backfill_history(
            self.layers, self.warehouse, self.args.first, self.args.last
        )
        return self._show(
            kpi_history.groupBy("snapshot_date").count().orderBy("snapshot_date")
        )

    def sql(self) -> int:
        """Run a query over the stored tables, named like gold_app_health_summary."""
        warehouse = self.warehouse
        for layer in LAYERS:
            warehouse.register(layer)
        for name in SILVER_STEPS.keys() & warehouse.names(SILVER):
            silver_df = SILVER_STEPS[name].read(
                warehouse.table(SILVER, name), self.settings
            )
            silver_df.createOrReplaceTempView(f"{SILVER}_{name}")
        for name in warehouse.names(BRONZE):
            if (
                has_evolving_schema(warehouse.table(BRONZE, name))
                and name in self.args.query
            ):
                read_widened(warehouse.table(BRONZE, name)).createOrReplaceTempView(
                    f"{BRONZE}_{name}"
                )
        return self._show(self.spark.sql(self.args.query))

    def staff(self) -> int:
        """Apply employee requests, once or as they arrive, and rebuild the staff reports."""
        args = self.args
        employees = self.spark.read.parquet(args.employees)
        departments = self.spark.read.parquet(args.departments)
        if args.every:
            stream = FileStream(
                args.requests, self.warehouse, self.settings, args.every
            )
            start_employee_request_stream(
                stream, employees, departments
            ).awaitTermination()
            return 0
        store = apply_requests(
            employees,
            self.spark.read.parquet(args.requests),
            self.warehouse,
            self.settings,
        )
        store.refresh_reports(departments)
        return self._show(
            store.outcomes.read().groupBy("outcome").count().orderBy("outcome")
        )

    def stream(self) -> int:
        """Run a streaming job on a folder of arriving files."""
        args = self.args
        stream = FileStream(
            args.inbox,
            self.warehouse,
            self.settings,
            args.every,
            args.max_files,
            args.raw_files,
        )
        FEED_STREAMS[args.job](
            replace(stream, file_keys=self.file_keys)
        ).awaitTermination()
        return 0

    def superseded(self) -> int:
        """List the folders that no table needs any more."""
        for layer in LAYERS:
            for name in self.warehouse.names(layer):
                for folder in self.warehouse.table(layer, name).superseded_folders():
                    print(folder)
        return 0

    def _show(self, df: DataFrame) -> int:
        df.show(self.args.show, truncate=False)
        return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "opsgauge", description="Operational and workforce analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; default: that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time of the run in ISO form; default: now",
    )
    parser.add_argument(
        "--config",
        type=Path,
        help="a JSON file with 'settings' and 'file_keys' to override",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, has_warehouse: bool = True) -> argparse.ArgumentParser:
        help_text = getattr(CommandRunner, name).__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        if has_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the root folder of the tables"
            )
        return subparser

    def add_ingest_command(name: str) -> argparse.ArgumentParser:
        subparser = add_command(name)
        subparser.add_argument(
            "--raw",
            required=True,
            help="the folder that has a subfolder of daily files per feed",
        )
        subparser.add_argument(
            "--dates",
            nargs="+",
            type=date.fromisoformat,
            help="batch dates to land; default: all",
        )
        return subparser

    def add_source_arguments(subparser: argparse.ArgumentParser) -> None:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--root",
            help="the folder that holds the warehouses 'endpoint' and 'network'",
        )
        source_group.add_argument(
            "--archive", help="a folder of Parquet tables to query in place"
        )

    add_ingest_command("daily").add_argument("family", choices=FAMILIES)
    add_ingest_command("explore").add_argument(
        "feed", help="the subfolder that holds the feed's JSON lines"
    )

    subparser = add_ingest_command("refresh")
    subparser.add_argument("family", choices=FAMILIES)
    subparser.add_argument("--feeds", nargs="+", help="default: all of the family")
    subparser.add_argument("--stages", nargs="+", choices=LAYERS, default=LAYERS)
    scope_group = subparser.add_mutually_exclusive_group()
    for scope in (Scope.INCREMENTAL, Scope.REBUILD):
        flag = f"--{scope.name.lower()}"
        scope_group.add_argument(
            flag, action="store_const", dest="scope", const=scope, help=scope.value
        )
    subparser.add_argument(
        "--extra-tables",
        action="store_true",
        help="also write the trend and traffic tables",
    )

    subparser = add_command("replay", has_warehouse=False)
    subparser.add_argument("family", choices=FAMILIES)
    subparser.add_argument(
        "--archive", required=True, help="the folder of Parquet tables to read"
    )
    subparser.add_argument(
        "--raw", required=True, help="the folder to write the daily files to"
    )

    add_command("check").add_argument(
        "--prefix", default="gold_", help="what precedes a table's name in SQL"
    )
    add_command("dashboard")
    add_command("sql").add_argument("query")

    subparser = add_command("query", has_warehouse=False)
    subparser.add_argument(
        "name",
        choices=discover_queries(LAYER_PACKAGES),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_source_arguments(subparser)
    subparser.add_argument(
        "--out", help="a new folder for the whole result as Parquet; default: print it"
    )

    subparser = add_command("read")
    subparser.add_argument("kind", choices=READS)
    subparser.add_argument(
        "arguments",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as department=D01 page=2",
    )

    subparser = add_command("history")
    subparser.add_argument("first", type=date.fromisoformat)
    subparser.add_argument("last", type=date.fromisoformat)
    add_source_arguments(subparser)

    interval_help = "keep running and look for new files this often, such as '1 minute'"
    subparser = add_command("staff")
    subparser.add_argument(
        "--employees",
        required=True,
        help="Parquet: the table that a new warehouse starts from",
    )
    subparser.add_argument(
        "--departments", required=True, help="Parquet: department names and divisions"
    )
    subparser.add_argument("--requests", required=True, help="Parquet: the request log")
    subparser.add_argument("--every", help=interval_help)

    subparser = add_command("stream")
    subparser.add_argument("job", choices=FEED_STREAMS)
    subparser.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    subparser.add_argument(
        "--raw-files",
        action="store_true",
        help="read the feed's own JSON or CSV, not Parquet",
    )
    subparser.add_argument(
        "--max-files", type=int, help="how many files a batch takes at most"
    )
    subparser.add_argument("--every", help=interval_help)

    add_command("superseded")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    config = json.loads(args.config.read_text()) if args.config else {}
    settings = Settings.from_overrides(
        args.as_of or datetime.now(UTC), config.get("settings", {})
    )
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(c.split("=", 1) for c in args.conf)
    )
    try:
        return getattr(
            CommandRunner(spark, args, settings, config.get("file_keys", {})),
            args.command,
        )()
    except TableNotFound as exc:
        log.error("%s", exc)
        return 1
    except StepFailed:
        log.exception(
            "The run failed. Finished tables stay, and it is safe to run it again"
        )
        return 1
