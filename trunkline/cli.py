"""Command-line interface. Settings and schema files are validated before starting a Spark session."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from trunkline.operators.lookups import Lookups
from trunkline.plans.backfill import backfill_folder
from trunkline.plans.reload import reload_archived_date
from trunkline.plans.repair import repair_unmatched
from trunkline.queries.catalog import QUERIES
from trunkline.session import build_session
from trunkline.settings import Settings, SettingsError
from trunkline.sinks.fact_table import FactTable
from trunkline.sinks.table import list_superseded_paths
from trunkline.sources.layout import DELIMITER, LayoutError, RecordLayout
from trunkline.sources.replay import stream_folder
from trunkline.sources.warehouse import (
    FACT_WRITE_SCHEMA,
    DimensionError,
    parquet_tables,
)
from trunkline.streaming.archive import (
    TARGET_FILE_BYTES,
    compact_archive,
    read_archive,
    list_replaced_files,
)
from trunkline.streaming.batches import await_all
from trunkline.streaming.corrections import start_corrections
from trunkline.streaming.fact_load import FactLoad, open_fact_sink, publish_lookups
from trunkline.streaming.monitors import MONITORS, start_monitor
from trunkline.streaming.periods import StateMismatchError
from trunkline.streaming.positions import consumer_lag
from trunkline.streaming.publisher import start_file_replay
from trunkline.streaming.service import ReconciliationError, Service

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50
_USER_ERRORS = (
    SettingsError,
    LayoutError,
    DimensionError,
    ReconciliationError,
    StateMismatchError,
    FileExistsError,
)


def _load(arguments: Namespace) -> None:
    """Load the topic's messages into the fact table."""
    await_all(
        FactLoad(Settings.load(arguments.settings)).start(
            build_session(), arguments.drain
        )
    )


def _service(arguments: Namespace) -> None:
    """Stream the topic to the archive, fact table, drill-down table and dashboard; reconcile them if drained."""
    service = Service(Settings.load(arguments.settings))
    spark = build_session()
    await_all(service.start(spark, arguments.drain))
    if arguments.drain:
        service.reconcile(spark, arguments.since)


def _monitor(arguments: Namespace) -> None:
    """Run a streaming monitor on the topic and write its tables to a folder."""
    settings = Settings.load(arguments.settings)
    await_all(
        [
            start_monitor(
                build_session(),
                arguments.job,
                settings,
                arguments.output,
                arguments.drain,
            )
        ]
    )


def _corrections(arguments: Namespace) -> None:
    """Stream full fact rows with a write_seq from a Parquet folder and upsert them."""
    settings = Settings.load(arguments.settings)
    spark = build_session()
    writes_df = stream_folder(
        spark, arguments.folder, FACT_WRITE_SCHEMA, settings.files_per_batch
    )
    schedule = settings.schedule("corrections", arguments.drain)
    await_all(
        [
            start_corrections(
                writes_df, partial(open_fact_sink, settings=settings), schedule
            )
        ]
    )


def _lag(arguments: Namespace) -> None:
    """Show the consumer group lag for the fact load."""
    settings = Settings.load(arguments.settings)
    settings.require("consumer_group")
    consumer_lag(build_session(), settings).orderBy(
        "lag_messages", ascending=False
    ).show(_MAX_DISPLAY_ROWS, truncate=False)


def _reload(arguments: Namespace) -> None:
    """Replace the fact rows of the messages archived on one date."""
    settings = Settings.load(arguments.settings)
    settings.require("fact_folder", "archive_folder")
    spark = build_session()
    table = FactTable(spark, settings.fact_folder)
    lookups = Lookups.from_dimensions(settings.dimensions(spark))
    row_count = reload_archived_date(
        table, settings.archive_folder, arguments.day, lookups, settings.record_layout()
    )
    log.info("reloaded %d fact rows", row_count)


def _repair(arguments: Namespace) -> None:
    """Add missing trunks and causes to a new dimension version and update the archived messages' fact rows."""
    settings = Settings.load(arguments.settings)
    settings.require("fact_folder", "archive_folder", "dimension_folder")
    spark = build_session()
    table = FactTable(spark, settings.fact_folder)
    messages_df = read_archive(spark, settings.archive_folder, arguments.day)
    updated_df = repair_unmatched(
        table,
        messages_df,
        settings.dimension_folder,
        arguments.versions,
        settings.record_layout(),
    )
    log.info("rebooked %d fact rows", updated_df.count())


def _reconcile(arguments: Namespace) -> None:
    """Reconcile the outputs of a service that has caught up with the topic."""
    totals_df = Service(Settings.load(arguments.settings)).reconcile(
        build_session(), arguments.since
    )
    totals_df.orderBy("hour_start", ascending=False).show(_MAX_DISPLAY_ROWS)


def _publish_lookups(arguments: Namespace) -> None:
    """Refresh the dimension lookups; a running load picks them up at its next flush."""
    settings = Settings.load(arguments.settings)
    publish_lookups(build_session(), settings)


def _publish_files(arguments: Namespace) -> None:
    """Publish the lines of a folder of record files to the topic."""
    settings = Settings.load(arguments.settings)
    topic = settings.topic()
    schedule = settings.schedule("file_replay", arguments.drain)
    await_all(
        [
            start_file_replay(
                build_session(),
                arguments.folder,
                topic,
                schedule,
                settings.files_per_batch,
            )
        ]
    )


def _backfill(arguments: Namespace) -> None:
    """Load a folder of record files into a fact table; files loaded before are skipped."""
    layout = RecordLayout.load(arguments.schema_file, arguments.delimiter)
    spark = build_session()
    lookups = Lookups.from_dimensions(parquet_tables(spark, arguments.dimensions))
    added_df = backfill_folder(
        FactTable(spark, arguments.table),
        arguments.folder,
        lookups,
        arguments.rejects,
        layout,
    )
    log.info("added %d fact rows", added_df.count())


def _import_facts(arguments: Namespace) -> None:
    """Create a fact table from existing fact rows in Parquet."""
    FactTable.create(build_session().read.parquet(arguments.facts), arguments.table)


def _upsert(arguments: Namespace) -> None:
    """Upsert full rows with a write_seq from Parquet into a fact table."""
    spark = build_session()
    FactTable(spark, arguments.table).upsert(spark.read.parquet(arguments.writes))


def _fold(arguments: Namespace) -> None:
    """Compact a fact table's pending corrections into its blocks to speed up reads."""
    FactTable(build_session(), arguments.table).fold_corrections()


def _superseded(arguments: Namespace) -> None:
    """List the paths that a table no longer uses. Nothing is deleted."""
    for path in list_superseded_paths(build_session(), arguments.table):
        print(path)


def _compact_archive(arguments: Namespace) -> None:
    """Compact the raw archive's completed date partitions and list the replaced files. Nothing is deleted."""
    spark = build_session()
    log.info(
        "merged %d dates",
        len(compact_archive(spark, arguments.archive, arguments.target_mb << 20)),
    )
    for path in list_replaced_files(spark, arguments.archive):
        print(path)


def _query(arguments: Namespace) -> None:
    """Run a built-in query on a warehouse folder."""
    result_df = QUERIES[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trunkline", description="Call detail record loads and reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    def add_streaming_command(
        name: str, handler: Callable[[Namespace], None], *positional: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, "settings", *positional)
        subparser.add_argument(
            "--drain",
            action="store_true",
            help="stop after the input that is there now",
        )
        return subparser

    add_streaming_command("load", _load)
    for reconcile_parser in (
        add_streaming_command("service", _service),
        add_command("reconcile", _reconcile, "settings"),
    ):
        reconcile_parser.add_argument(
            "--since",
            type=date.fromisoformat,
            default=date.min,
            help="first day to reconcile",
        )
    add_streaming_command("monitor", _monitor, "output").add_argument(
        "--job", choices=MONITORS, required=True
    )
    add_streaming_command("publish-files", _publish_files, "folder")
    add_streaming_command("corrections", _corrections, "folder")
    add_command("publish-lookups", _publish_lookups, "settings")
    add_command("lag", _lag, "settings")
    add_command("reload", _reload, "settings").add_argument(
        "day", type=date.fromisoformat
    )
    repair_parser = add_command("repair", _repair, "settings", "versions")
    repair_parser.add_argument(
        "--day", type=date.fromisoformat, help="only the messages archived on this date"
    )

    backfill_parser = add_command("backfill", _backfill, "folder", "table")
    backfill_parser.add_argument(
        "--dimensions", required=True, help="folder of the dimension tables"
    )
    backfill_parser.add_argument(
        "--rejects", required=True, help="folder for calls without a start time"
    )
    backfill_parser.add_argument(
        "--schema-file", help="record layout; by default the bundled one"
    )
    backfill_parser.add_argument("--delimiter", default=DELIMITER)
    add_command("import-facts", _import_facts, "facts", "table")
    add_command("upsert", _upsert, "writes", "table")
    add_command("fold", _fold, "table")
    add_command("superseded", _superseded, "table")
    compact_parser = add_command("compact-archive", _compact_archive, "archive")
    compact_parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="size of the merged files",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; by default some rows are shown",
    )
    add_command("list-queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a one-line message on user errors."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trunkline").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except _USER_ERRORS as error:
        raise SystemExit(f"trunkline: {error}") from error
