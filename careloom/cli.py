"""Command-line interface for running jobs and reports, landing, publishing and streaming."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from careloom.analytics import queries as analytics
from careloom.clinical import queries as clinical
from careloom.extracts import queries as extracts
from careloom.models import queries as models
from careloom.plans import publication, transfers
from careloom.plans import queries as loads
from careloom.plans.datamart import export_study
from careloom.plans.jobs import run_fact_remapping, run_vocabulary_upgrade
from careloom.quality import queries as quality
from careloom.schemas import SOURCE_SCHEMAS, TARGET_SCHEMAS
from careloom.session import build_session
from careloom.site import EDITION_RELEASE_DATE
from careloom.sources import files
from careloom.sources.database import BATCH_SIZE, Database
from careloom.sources.hospital import HospitalSource
from careloom.sources.mapping_files import read_mapping_files
from careloom.sources.warehouse import Warehouse
from careloom.streaming import lab_monitors
from careloom.streaming import loads as streaming_loads
from careloom.streaming.runner import read_file_stream
from careloom.vocabulary import queries as vocabulary
from careloom.vocabulary.starter_mappings import build_starter_mappings

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (loads, clinical, extracts, vocabulary, quality, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

STREAMS = (
    "measurement",
    "diagnosis_codes",
    streaming_loads.CURRENT_STAYS.name,
    lab_monitors.DAILY_COUNTS.name,
    lab_monitors.LATEST_VALUES.name,
    lab_monitors.ABNORMAL_EPISODES.name,
    lab_monitors.ORDER_STATUS.name,
)

_DATABASE_HELP = "a JSON file with the JDBC url and options"
_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("careloom").setLevel(logging.INFO)
    command = options.pop("command")
    command(SparkSession.getActiveSession() or build_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: operational commands, plus one per query with its parameters as options."""
    parser = argparse.ArgumentParser(prog="careloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, function: Callable, command: Callable
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = commands.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(command=command)
        return subparser

    land = add_command("land", _land, _land)
    land.add_argument("--source-dir", required=True)
    land.add_argument("--database", type=_database, help=_DATABASE_HELP)
    land.add_argument(
        "--table",
        dest="tables",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FROM"),
    )
    land.add_argument("--mappings", nargs="+", default=[], metavar="CSV")
    land.add_argument("--starter-mappings", dest="with_starters", action="store_true")
    land.add_argument("--n-slices", type=int, default=8)
    land.add_argument("--batch-size", type=int, default=BATCH_SIZE)

    publish = add_command("publish", _publish, _publish)
    publish.add_argument("--target-dir", required=True)
    publish.add_argument(
        "--database", type=_database, required=True, help=_DATABASE_HELP
    )
    publish.add_argument("--schema", default="omop")
    publish.add_argument("--tables", nargs="+", default=list(TARGET_SCHEMAS))
    publish.add_argument(
        "--create", action="store_true", help="first create tables and keys"
    )
    publish.add_argument(
        "--truncate", action=argparse.BooleanOptionalAction, default=True
    )
    publish.add_argument(
        "--cascade", action=argparse.BooleanOptionalAction, default=True
    )
    publish.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    publish.add_argument("--max-connections", type=int, default=8)

    upgrade = add_command("upgrade", _upgrade, _upgrade)
    upgrade.add_argument("--source-dir", required=True)
    upgrade.add_argument("--target-dir", required=True)
    upgrade.add_argument(
        "--released", type=date.fromisoformat, default=EDITION_RELEASE_DATE
    )

    remap = add_command("remap", _remap, _remap)
    remap.add_argument("--source-dir", required=True)
    remap.add_argument("--target-dir", required=True)

    export = add_command("export", _export, _export)
    for option in (
        "--target-dir",
        "--cohort-dir",
        "--secret-file",
        "--export-dir",
        "--keys-dir",
    ):
        export.add_argument(option, required=True)

    stream = add_command("stream", _stream, _stream)
    stream.add_argument("name", choices=STREAMS)
    for option in ("--inbox-dir", "--source-dir", "--target-dir"):
        stream.add_argument(option, required=True)
    stream.add_argument(
        "--interval", help='such as "1 minute"; by default, catch up and end'
    )
    stream.add_argument("--max-files-per-batch", type=int)

    for name, query in QUERIES.items():
        _add_query_options(add_command(name, query, partial(_run_query, query)), query)
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    parser.add_argument(
        "--output-dir", help="write the result to this new Parquet folder"
    )
    for parameter in inspect.signature(query).parameters.values():
        add_option = partial(
            parser.add_argument,
            "--" + parameter.name.replace("_", "-"),
            default=argparse.SUPPRESS,
        )
        if parameter.name == "blocklist":
            add_option(nargs=2, action="append", metavar=("PATIENT", "STAY"))
        elif parameter.name == "database":
            add_option(type=_database, help=_DATABASE_HELP)
        elif parameter.annotation is bool:
            add_option(
                action=argparse.BooleanOptionalAction,
                help=f"default: {parameter.default}",
            )
        elif parameter.annotation in _PARSERS:
            is_required = parameter.default is parameter.empty
            help_text = None if is_required else f"default: {parameter.default}"
            add_option(
                type=_PARSERS[parameter.annotation],
                required=is_required,
                help=help_text,
            )


def _run_query(
    query: Callable, spark: SparkSession, output_dir: str | None, **parameters
) -> None:
    """Run a query, optionally write the result to Parquet, and print the row count.

    Rows are never printed because they can identify patients and console output ends up in logs.
    """
    result = query(spark, **parameters)
    if output_dir is not None:
        result.write.parquet(output_dir)
        result = spark.read.schema(result.schema).parquet(output_dir)
    print(f"{query.__name__}: {result.count()} rows")


def _land(
    spark: SparkSession,
    source_dir: str,
    database: Database | None,
    tables: Sequence[tuple[str, str]],
    mappings: Sequence[str],
    with_starters: bool,
    **reading: int,
) -> None:
    """Copy database tables and mapping CSV files into a new source directory."""
    source = HospitalSource(spark, source_dir)
    if tables and database is None:
        raise SystemExit("--table needs --database")
    for name, table in tables:
        transfers.land_table(
            spark,
            database,
            table,
            SOURCE_SCHEMAS[name],
            source.path_of(name),
            slice_by=transfers.SLICE_COLUMNS.get(name),
            **reading,
        )
    if mappings or with_starters:
        records = read_mapping_files(spark, mappings)
        if with_starters:
            records = records.unionByName(build_starter_mappings(spark))
        records.write.parquet(source.path_of("code_mappings"))


def _publish(
    spark: SparkSession,
    target_dir: str,
    database: Database,
    schema: str,
    tables: Sequence[str],
    create: bool,
    **options: int,
) -> None:
    """Sync the warehouse tables to a database schema.

    By default, the target tables and all tables that reference them are truncated before a full
    load. With --no-truncate, only new rows and changed visit links are written.
    """
    if create:
        publication.create_target(spark, database, schema)
    release = Warehouse(spark, target_dir).latest()
    publication.publish_tables(
        release, database, publication.in_schema(schema, tables), **options
    )


def _upgrade(
    spark: SparkSession, source_dir: str, target_dir: str, released: date
) -> None:
    """Upgrade the warehouse to the source's edition of the standard vocabularies."""
    source = HospitalSource(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    run_vocabulary_upgrade(source, warehouse, released=released)


def _remap(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Remap stored facts after a vocabulary upgrade, preserving the ids of those still valid."""
    run_fact_remapping(HospitalSource(spark, source_dir), Warehouse(spark, target_dir))


def _export(
    spark: SparkSession,
    target_dir: str,
    cohort_dir: str,
    secret_file: str,
    export_dir: str,
    keys_dir: str,
) -> None:
    """Export pseudonymised, date-shifted data for a cohort (a Parquet table of person ids)."""
    export_study(
        Warehouse(spark, target_dir).latest(),
        spark.read.parquet(cohort_dir),
        Path(secret_file).read_text(encoding="utf-8").strip(),
        Warehouse(spark, export_dir),
        Warehouse(spark, keys_dir),
    )


def _stream(
    spark: SparkSession,
    name: str,
    inbox_dir: str,
    source_dir: str,
    target_dir: str,
    interval: str | None,
    max_files_per_batch: int | None,
) -> None:
    """Incrementally update a table from Parquet files arriving in <inbox-dir>/<source table>."""
    source = HospitalSource(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    stateful = (
        streaming_loads.CURRENT_STAYS,
        lab_monitors.DAILY_COUNTS,
        lab_monitors.ORDER_STATUS,
    )
    bounded = name in {table.name for table in stateful}

    def read_inbox(table: str) -> DataFrame:
        table_dir = files.join(inbox_dir, table)
        return read_file_stream(
            spark,
            table,
            table_dir,
            max_files_per_batch=max_files_per_batch,
            bounded=bounded,
        )

    match name:
        case "measurement":
            load = streaming_loads.prepare_measurement_load(source, warehouse)
            start = partial(
                streaming_loads.load_measurements, read_inbox("lab_results"), load
            )
        case "diagnosis_codes":
            start = partial(
                streaming_loads.register_diagnosis_codes, read_inbox("diag"), source
            )
        case streaming_loads.CURRENT_STAYS.name:
            start = partial(streaming_loads.track_stays, read_inbox("rss"))
        case lab_monitors.DAILY_COUNTS.name:
            start = partial(
                lab_monitors.count_daily_results, read_inbox("lab_results"), source
            )
        case lab_monitors.LATEST_VALUES.name:
            start = partial(
                lab_monitors.track_latest_values, read_inbox("lab_results"), source
            )
        case lab_monitors.ABNORMAL_EPISODES.name:
            start = partial(
                lab_monitors.track_abnormal_episodes, read_inbox("lab_results"), source
            )
        case _:
            streams = read_inbox("lab_demands"), read_inbox("lab_results")
            start = partial(lab_monitors.match_orders_with_results, *streams)
    start(warehouse, interval=interval).awaitTermination()


def _database(connection_file: str) -> Database:
    """Load the JDBC URL and options from a JSON file.

    Credentials are read from a file because command-line arguments are visible to other users.
    """
    options = json.loads(Path(connection_file).read_text(encoding="utf-8"))
    return Database(options.pop("url"), options)
