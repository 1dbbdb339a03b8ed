"""Profile CSV data lakes and discover relationships between their tables."""

import argparse
import inspect
import json
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakegauge.lake import TABLE_KEY
from lakegauge.plans.ingest import land_folder
from lakegauge.plans.joined_tables import JoinedTables
from lakegauge.plans.masked_lake import MaskedLake
from lakegauge.plans.overlap_crawl import crawl_overlap
from lakegauge.plans.profile_catalog import FILES_PER_BATCH, ProfileCatalog
from lakegauge.plans.profile_crawl import crawl_profiles
from lakegauge.plans.subject_erasure import OUTCOMES, erase_subjects
from lakegauge.plans.subject_search import find_subject_records
from lakegauge.plans.typed_tables import TypedTables
from lakegauge.queries.registry import QUERIES
from lakegauge.session import build_session
from lakegauge.sources.connection import CONNECTION_TYPES, LOCAL_STORAGE, Connection
from lakegauge.sources.tables import read_landed_lake
from lakegauge.streaming.file_profiles import FileProfileStream
from lakegauge.toolkit.scratch import scratch_scope, store

PASSWORD_VARIABLE = "LAKEGAUGE_PASSWORD"
SECRET_VARIABLE = "LAKEGAUGE_SECRET"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "folder" in options:
        try:
            options.connection = _connection(options)
        except ValueError as error:
            parser.error(str(error))
    if options.run is _run_mask and not os.environ.get(SECRET_VARIABLE):
        parser.error(f"Put the secret for the pseudonyms in {SECRET_VARIABLE}")
    print(options.run(SparkSession.getActiveSession() or build_session(), options))


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> str:
    """Profile every CSV file under a folder, or only the columns declared in a manifest."""
    profiles = crawl_profiles(spark, options.connection, options.output)
    return f"Wrote {profiles.count()} column profiles; {_summarize_rejects(spark, options.output)}"


def _run_overlap(spark: SparkSession, options: argparse.Namespace) -> str:
    """Measure value overlap between columns of different tables within each schema."""
    comparisons = crawl_overlap(spark, options.connection, options.output)
    return f"Wrote {comparisons.count()} comparisons; {_summarize_rejects(spark, options.output)}"


def _catalog(spark: SparkSession, options: argparse.Namespace) -> str:
    """Incrementally profile files into a catalog, skipping those already cataloged."""
    catalog = ProfileCatalog(spark, options.output)
    remaining = catalog.crawl(
        options.connection, options.files_per_batch, options.max_batches
    )
    return f"The catalog holds {catalog.files().count()} files; {remaining} are still to do"


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> str:
    """Profile CSV files as they arrive under a path or URI."""
    stream = FileProfileStream(spark, options.root, options.output)
    stream.start(options.interval).awaitTermination()
    return f"The catalog holds {stream.catalog.files().count()} files"


def _run_land(spark: SparkSession, options: argparse.Namespace) -> str:
    """Ingest CSV files into the Parquet tables that `query` reads."""
    land_folder(spark, options.connection, options.output)
    return f"Landed the lake; {_summarize_rejects(spark, options.output)}"


def _run_load(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write every table as typed Parquet and reconcile it against its source files."""
    tables = TypedTables(spark, options.output)
    load_dir = tables.load(options.connection)
    return f"Stored {tables.catalog().count()} columns in {load_dir}/tables; {_summarize_rejects(spark, load_dir)}"


def _run_mask(spark: SparkSession, options: argparse.Namespace) -> str:
    """Publish a pseudonymized copy of a landed lake, keyed by $LAKEGAUGE_SECRET."""
    masked_lake = MaskedLake(spark, options.output)
    masked_lake.publish(
        read_landed_lake(spark, options.tables), os.environ[SECRET_VARIABLE]
    )
    return f"Masked {masked_lake.masked_columns().count()} columns of {masked_lake.records().count()} records"


def _run_widen(spark: SparkSession, options: argparse.Namespace) -> str:
    """Denormalize each table of a landed lake by joining its parent and grandparent tables."""
    tables = JoinedTables(spark, options.output)
    tables.publish(read_landed_lake(spark, options.tables))
    return f"Published {tables.columns().select('table_id').distinct().count()} wide tables"


def _run_access(spark: SparkSession, options: argparse.Namespace) -> str:
    """Export all records of a landed lake that belong to the listed data subjects."""
    lake = read_landed_lake(spark, options.tables)
    subjects = spark.read.text(options.subjects)
    matched_df = find_subject_records(lake, subjects, options.output)
    return f"Found {matched_df.count()} records of {matched_df.select('subject').distinct().count()} subjects"


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write a copy of a landed lake without the records of the listed data subjects."""
    lake = read_landed_lake(spark, options.tables)
    subjects = spark.read.text(options.subjects)
    table_path = F.concat_ws("/", *TABLE_KEY)
    files_on_hold = lake.files.filter(table_path.isin(options.hold))
    if unknown_tables := set(options.hold) - {
        name for (name,) in files_on_hold.select(table_path).distinct().collect()
    }:
        raise SystemExit(f"No such table to hold: {', '.join(sorted(unknown_tables))}")
    report_df = erase_subjects(lake, subjects, options.output, files_on_hold)
    totals = (F.zeroifnull(F.sum(f"{outcome}_records")) for outcome in OUTCOMES)
    erased_count, *retained_counts = report_df.select(*totals).first()
    return f"Erased {erased_count} records; {sum(retained_counts)} had to stay, see {options.output}/outcomes"


def _run_query(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run a built-in query over a folder of Parquet tables."""
    query = QUERIES[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    with scratch_scope(spark):
        result_df = query(
            spark,
            options.tables,
            **({"output": options.output} if accepts_output else {}),
        )
        stored_df = store(result_df, f"{options.output}/result")
    stored_df.show(truncate=40)
    return f"Wrote {stored_df.count()} rows to {options.output}/result"


def _summarize_rejects(spark: SparkSession, output: str) -> str:
    return f"{spark.read.text(f'{output}/rejects').count()} skipped paths are in {output}/rejects"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakegauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the results"
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_source_arguments(add_command("profile", _run_profile), with_manifest=True)
    _add_source_arguments(add_command("overlap", _run_overlap))
    _add_source_arguments(add_command("land", _run_land), with_manifest=True)
    _add_source_arguments(add_command("load", _run_load))
    publish_parsers = add_command("mask", _run_mask), add_command("widen", _run_widen)
    access = add_command("access", _run_access)
    erase = add_command("erase", _run_erase)
    for subparser in (*publish_parsers, access, erase):
        subparser.add_argument("tables", help="the folder that `land` wrote")
    for subparser in (access, erase):
        subparser.add_argument(
            "--subjects", required=True, help="a text file, one identifier per line"
        )
    erase.add_argument(
        "--hold",
        action="append",
        default=[],
        metavar="SCHEMA/TABLE",
        help="a table to keep whole",
    )

    catalog = add_command("catalog", _catalog)
    _add_source_arguments(catalog)
    catalog.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    catalog.add_argument("--max-batches", type=int, help="stop after this many batches")

    watch = add_command("watch", _run_watch)
    watch.add_argument("root", help="the root of the lake")
    watch.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop once caught up"
    )

    query_help = "\n".join(
        f"  {name:25}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    query = add_command(
        "query",
        _run_query,
        epilog=f"queries:\n{query_help}",
        formatter_class=raw_formatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("tables", help="the folder that holds the tables")
    return parser


def _add_source_arguments(
    parser: argparse.ArgumentParser, with_manifest: bool = False
) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("folder", nargs="?", help="the root of the lake: a path or URI")
    source.add_argument(
        "--request", type=Path, help="a JSON file with the whole connection"
    )
    if with_manifest:
        parser.add_argument("--manifest", help="a CSV file of declared columns")
    remote = parser.add_argument_group(
        "remote hosts", f"The password is ${PASSWORD_VARIABLE}."
    )
    remote.add_argument(
        "--type", default=LOCAL_STORAGE, help=", ".join(CONNECTION_TYPES)
    )
    for name in ("--host", "--port", "--username"):
        remote.add_argument(name)
    remote.add_argument(
        "--mount-point", help="where the host's tree is mounted, if it is"
    )


def _connection(options: argparse.Namespace) -> Connection:
    password = os.environ.get(PASSWORD_VARIABLE)
    if options.request:
        return Connection.from_request(
            {"password": password, **json.loads(options.request.read_text())}
        )
    return Connection(
        options.type,
        options.folder,
        getattr(options, "manifest", None),
        options.host,
        options.port,
        options.username,
        password,
        options.mount_point,
    )
