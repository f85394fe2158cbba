"""Command-line interface: python -m playmart COMMAND."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from playmart.audits import files, keys
from playmart.maintenance.compaction import compact
from playmart.maintenance.export import export_facts
from playmart.maintenance.facts import erase_users
from playmart.maintenance.migration import add_fact_columns
from playmart.maintenance.recovery import replay_rejected
from playmart.maintenance.withdrawal import withdraw
from playmart.plans import staging, star
from playmart.plans.backfill import backfill
from playmart.plans.load import RejectedRecordsError, load_files
from playmart.registry import named_queries
from playmart.session import build_session, session_settings
from playmart.sources import raw_files
from playmart.sources.archive import pack_files
from playmart.sources.feeds import Feeds
from playmart.sources.jsonpaths import read_path_file
from playmart.sources.warehouse import Warehouse
from playmart.streaming.ingest import follow_files, ingest_logs

logger = logging.getLogger("playmart")


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(args.master),
        args.warehouse,
        args.schema,
        args.buckets,
        args.shards,
    )


def _read_optional_paths(
    spark: SparkSession, path_file: str | None
) -> list[str] | None:
    return read_path_file(spark, path_file) if path_file else None


def _resolve_inputs(spark: SparkSession, args: argparse.Namespace) -> tuple:
    return (
        args.logs,
        args.songs,
        _read_optional_paths(spark, args.event_paths),
        _read_optional_paths(spark, args.song_paths),
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an equals sign")
    return name, value


def _show(title: str, df: DataFrame, args: argparse.Namespace) -> None:
    print(title)
    df.show(args.rows, truncate=60)


def _load(args: argparse.Namespace) -> None:
    """Load raw log and song files into the star schema, inserting only new rows."""
    warehouse = _warehouse(args)
    load_files(
        warehouse,
        *_resolve_inputs(warehouse.spark, args),
        quarantine=args.quarantine,
        replayable=args.replayable,
    )
    _show("Rows stored", star.count_table_rows(star.read_star(warehouse)), args)


def _backfill(args: argparse.Namespace) -> None:
    """Backfill historical data one log folder at a time."""
    warehouse = _warehouse(args)
    for run in backfill(warehouse, *_resolve_inputs(warehouse.spark, args)):
        print(
            f"{run.folder or '.'}: {run.events_staged} staged, {run.events_rejected} rejected, {run.rows_added}"
        )


def _ingest(args: argparse.Namespace) -> None:
    """Ingest log files added since the last run into a typed table, quarantining invalid records."""
    warehouse = _warehouse(args)
    lines = raw_files.stream_raw_lines(warehouse.spark, args.logs, args.files_per_batch)
    with session_settings(
        warehouse.spark, raw_files.small_file_settings(warehouse.spark)
    ):
        ingest_logs(
            warehouse,
            lines,
            _read_optional_paths(warehouse.spark, args.event_paths),
            args.every,
        ).awaitTermination()


def _follow(args: argparse.Namespace) -> None:
    """Stream log files added since the last run into the star schema, quarantining invalid records."""
    warehouse = _warehouse(args)
    inputs = _resolve_inputs(warehouse.spark, args)
    follow_files(
        warehouse,
        *inputs,
        interval=args.every,
        max_files_per_batch=args.files_per_batch,
    ).awaitTermination()


def _pack(args: argparse.Namespace) -> None:
    """Add song files to an archive of a few large files, which any load can read instead of the originals."""
    spark = build_session(args.master)
    with session_settings(spark, raw_files.small_file_settings(spark)):
        pack_files(
            Warehouse(spark, args.archive),
            raw_files.read_whole_files(spark, args.songs),
        )


def _replay(args: argparse.Namespace) -> None:
    """Widen text columns and load the rejected records that now pass validation."""
    warehouse = _warehouse(args)
    widths = {name: int(width) for name, width in args.widths}
    paths = (
        _read_optional_paths(warehouse.spark, path_file)
        for path_file in (args.event_paths, args.song_paths)
    )
    outcomes = replay_rejected(warehouse, widths, *paths)
    _show(
        "Rejected records",
        outcomes.groupBy("table_name", expr("faults_after = 0 AS recovered")).count(),
        args,
    )


def _withdraw(args: argparse.Namespace) -> None:
    """Roll back one day's deliveries from the star schema."""
    warehouse = _warehouse(args)
    feeds = Feeds(warehouse.spark, args.feeds)
    withdraw(warehouse, feeds.log, feeds.catalog, args.day)
    _show("Rows stored", star.count_table_rows(star.read_star(warehouse)), args)


def _migrate(args: argparse.Namespace) -> None:
    """Add text columns to the fact table and backfill them from the raw logs."""
    warehouse = _warehouse(args)
    add_fact_columns(
        warehouse,
        dict(args.columns),
        args.logs,
        _read_optional_paths(warehouse.spark, args.event_paths),
    )


def _reset(args: argparse.Namespace) -> None:
    """Drop and recreate the five star schema tables, deleting all their data."""
    star.reset_star(_warehouse(args))


def _check(args: argparse.Namespace) -> None:
    """Show star schema row counts, key violations and the latest load errors."""
    warehouse = _warehouse(args)
    tables = star.read_star(warehouse)
    dimensions = {name: tables[name] for name in star.DIMENSION_KEYS}
    orphan_keys = keys.find_orphan_keys(
        tables[star.SONGPLAYS.name], dimensions, star.DIMENSION_KEYS
    )
    pk_violations = keys.find_primary_key_violations(dimensions, star.DIMENSION_KEYS)
    _show("Rows stored", star.count_table_rows(tables), args)
    _show(
        "Fact keys without a dimension row",
        orphan_keys.groupBy("column_name").count(),
        args,
    )
    _show(
        "Null and repeated dimension keys",
        pk_violations.groupBy("table_name", "problem").count(),
        args,
    )
    _show(
        "Latest load errors",
        staging.read_latest_errors(warehouse).drop("raw_record", "last_modified"),
        args,
    )


def _erase(args: argparse.Namespace) -> None:
    """Delete users and their fact rows from the star schema."""
    warehouse = _warehouse(args)
    erase_users(
        warehouse,
        warehouse.spark.read.csv(args.user_ids, "user_id bigint", mode="FAILFAST"),
    )
    _show("Rows stored", star.count_table_rows(star.read_star(warehouse)), args)


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files that frequent loads create in partitioned star schema tables."""
    warehouse = _warehouse(args)
    for spec in star.STAR_TABLES:
        if spec.partitioning:
            compact(warehouse.table(spec))


def _export(args: argparse.Namespace) -> None:
    """Export the fact table partitioned by year and month, with a manifest."""
    warehouse = _warehouse(args)
    manifest = export_facts(warehouse, Warehouse(warehouse.spark, args.target))
    _show("Exported", manifest.orderBy("year", "month"), args)


def _files(args: argparse.Namespace) -> None:
    """Show file counts and sizes for each folder under a location."""
    totals = files.folder_totals(
        raw_files.list_files(build_session(args.master), args.location)
    )
    _show("Largest folders", totals.orderBy(desc("total_bytes"), "folder"), args)


def _queries(_args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name:27} {inspect.getdoc(query)}")


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of recorded feeds."""
    result = named_queries()[args.name](build_session(args.master), args.feeds)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(args.name, result, args)


def _build_parser() -> argparse.ArgumentParser:
    common, storage, logs, songs, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or else local"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    storage.add_argument("--warehouse", required=True, help="folder of the tables")
    storage.add_argument(
        "--schema", help="catalog schema under which the tables are registered"
    )
    storage.add_argument(
        "--buckets",
        type=int,
        help="buckets for songplays and times, in a new warehouse",
    )
    storage.add_argument(
        "--shards",
        type=int,
        help="folders for the tables about users, in a new warehouse",
    )
    streaming.add_argument(
        "--every",
        help='keep running and look for files this often, such as "5 minutes"',
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )
    logs.add_argument("--logs", required=True, help="location of the JSON Lines logs")
    logs.add_argument(
        "--event-paths",
        help='file of the form {"jsonpaths": [...]} with one path per event column',
    )
    songs.add_argument(
        "--songs", required=True, help="location of the song files, or of their archive"
    )
    songs.add_argument("--song-paths", help="file with one JSON path per song column")

    parser = argparse.ArgumentParser(prog="playmart")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, func: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=func.__doc__,
            description=func.__doc__,
            parents=[common, *parents],
        )
        subparser.set_defaults(run=func)
        return subparser

    load = add_command("load", _load, storage, logs, songs)
    load.add_argument(
        "--quarantine",
        action="store_true",
        help="go on without bad records instead of failing",
    )
    load.add_argument(
        "--replayable",
        action="store_true",
        help="retain what a replay of rejected songs will need",
    )
    add_command("backfill", _backfill, storage, logs, songs)
    add_command("follow", _follow, storage, logs, songs, streaming)
    add_command("ingest", _ingest, storage, logs, streaming)
    pack = add_command("pack", _pack)
    pack.add_argument("--songs", required=True, help="location of the song files")
    pack.add_argument("--archive", required=True, help="folder of the archive")
    replay = add_command("replay", _replay, storage)
    replay.add_argument(
        "widths", nargs="*", type=_parse_assignment, metavar="COLUMN=BYTES"
    )
    replay.add_argument(
        "--event-paths", help="the file of event paths that the load used"
    )
    replay.add_argument(
        "--song-paths", help="the file of song paths that the load used"
    )
    withdrawal = add_command("withdraw", _withdraw, storage)
    withdrawal.add_argument(
        "day", type=date.fromisoformat, help="the date of delivery, such as 2021-01-03"
    )
    withdrawal.add_argument(
        "--feeds", required=True, help="folder of the recorded feeds that were loaded"
    )
    migrate = add_command("migrate", _migrate, storage, logs)
    migrate.add_argument(
        "columns", nargs="+", type=_parse_assignment, metavar="COLUMN=JSON_PATH"
    )
    add_command("reset", _reset, storage)
    add_command("check", _check, storage)
    add_command("compact", _compact, storage)
    add_command("erase", _erase, storage).add_argument(
        "--user-ids", required=True, help="text file with one id per line"
    )
    add_command("export", _export, storage).add_argument(
        "--target", required=True, help="folder to publish in"
    )
    add_command("files", _files).add_argument("location")
    add_command("queries", _queries)
    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(named_queries()), metavar="NAME")
    query.add_argument("--feeds", required=True, help="folder of recorded feeds")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default it is printed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(args)
    except RejectedRecordsError as error:
        logger.error("%s", error)
        return 1
    return 0
