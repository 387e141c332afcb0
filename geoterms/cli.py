"""Load, repair, inspect and query post tables. Results are printed as JSON lines."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import geoterms
from geoterms.plans.catalog import standard_reports
from geoterms.sources.schemas import TIMESTAMP_FORMAT_OPTIONS, FEED

_REGION_ARGUMENTS = {
    "lon": (float, "longitude of the centre, in degrees"),
    "lat": (float, "latitude of the centre, in degrees"),
    "radius_m": (float, "radius in metres"),
    "start": (int, "first epoch second"),
    "end": (int, "last epoch second"),
}


def _print_rows_as_json(df: DataFrame) -> None:
    json_col = F.to_json(
        F.struct("*"), {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"}
    )
    for (line,) in df.select(json_col).toLocalIterator():
        print(line)


def _get_region_kwargs(args: argparse.Namespace) -> dict[str, float]:
    return {name: getattr(args, name) for name in _REGION_ARGUMENTS}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON-lines files into a post table."""
    options = {
        "schema": FEED if args.declared_schema else None,
        "honour_deletes": args.honour_deletes,
    }
    if args.only_new:
        print(
            json.dumps(
                {
                    "files_loaded": geoterms.ingest_new_files(
                        spark, args.source, args.table, **options
                    )
                }
            )
        )
    else:
        stored = geoterms.ingest_posts(
            spark, args.source, args.table, name=args.name, **options
        )
        print(json.dumps({"stored": stored}))


def _organise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Optimise a post table's layout for time-range and radius queries."""
    geoterms.organise_table(spark, args.table, args.to or args.table)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing timestamps and locations from the raw fields."""
    print(
        json.dumps(
            asdict(geoterms.backfill_table(spark, args.table, args.to or args.table))
        )
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the posts whose ids appear in a Parquet table of delete notices, and block their re-ingestion."""
    geoterms.withdraw_posts(spark.read.parquet(args.notices), args.table)


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table's timestamp and location history, given Parquet tables of its updates and delete notices."""
    updates, notices = (
        spark.read.parquet(path) for path in (args.updates, args.notices)
    )
    geoterms.build_history(
        geoterms.scan_posts(spark, args.table), updates, notices, args.destination
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a word's daily counts by location for external use."""
    posts = geoterms.scan_posts(spark, args.table)
    result = geoterms.publish_word_counts(
        posts, args.word, args.destination, min_authors=args.min_authors
    )
    print(json.dumps(asdict(result)))


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a table's size, a sample post and its layout."""
    _print_rows_as_json(geoterms.inspect_posts(geoterms.scan_posts(spark, args.table)))
    print(json.dumps(asdict(geoterms.describe_layout(spark, args.table))))


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the posts within a radius and time range."""
    if args.as_of is None:
        _print_rows_as_json(
            geoterms.region_count(
                geoterms.scan_posts(spark, args.table), **_get_region_kwargs(args)
            )
        )
    else:
        _print_rows_as_json(
            geoterms.region_count_as_of(
                spark, args.table, as_of=args.as_of, **_get_region_kwargs(args)
            )
        )


def _word(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count occurrences of a word within a radius and time range."""
    query = geoterms.word_frequency_by_day if args.by_day else geoterms.word_frequency
    options = {
        "match_type": args.match_type,
        "regex": args.regex,
        "include_hashtags": args.hashtags,
    }
    _print_rows_as_json(
        query(
            geoterms.scan_posts(spark, args.table),
            args.word,
            **_get_region_kwargs(args),
            **options,
        )
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a standard report on a data directory."""
    report_df = standard_reports()[args.name].run(spark, args.data_dir)
    if args.to:
        report_df.write.parquet(args.to)
    else:
        _print_rows_as_json(report_df)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geoterms", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    ingest_parser = add_command("ingest", _ingest, "source", "table")
    idempotency_group = ingest_parser.add_mutually_exclusive_group()
    idempotency_group.add_argument(
        "--name", help="skip the load if the table already took one of this name"
    )
    idempotency_group.add_argument(
        "--only-new",
        action="store_true",
        help="keep a record of loaded files and skip those",
    )
    ingest_parser.add_argument(
        "--declared-schema",
        action="store_true",
        help="read the known fields; infer nothing",
    )
    ingest_parser.add_argument(
        "--honour-deletes",
        action="store_true",
        help="remove the posts that delete notices name",
    )
    for rewrite_parser in add_command("organise", _organise, "table"), add_command(
        "backfill", _backfill, "table"
    ):
        rewrite_parser.add_argument(
            "--to", help="write to this table instead of in place"
        )
    add_command("withdraw", _withdraw, "table", "notices")
    add_command("history", _history, "table", "updates", "notices", "destination")
    release_parser = add_command("release", _release, "table", "word", "destination")
    release_parser.add_argument(
        "--min-authors",
        type=int,
        default=5,
        help="how many authors every figure must rest on",
    )
    add_command("inspect", _inspect, "table")

    word_parser = add_command("word", _word, "table", "word")
    word_parser.add_argument(
        "--match-type", default="exact", help="substring, or anything else for exact"
    )
    word_parser.add_argument(
        "--regex",
        action="store_true",
        help="take the word as a Java regular expression",
    )
    word_parser.add_argument(
        "--hashtags",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="count hashtags too",
    )
    word_parser.add_argument(
        "--by-day",
        action="store_true",
        help="give the daily series instead of the total",
    )
    count_parser = add_command("count", _count, "table")
    count_parser.add_argument(
        "--as-of",
        type=float,
        help="take the table as a history, and count as at this epoch second",
    )
    for query_parser in word_parser, count_parser:
        for name, (arg_type, help_text) in _REGION_ARGUMENTS.items():
            query_parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                required=True,
                help=help_text,
            )

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name",
        choices=sorted(standard_reports()),
        metavar="name",
        help="see the reports command",
    )
    report_parser.add_argument("data_dir")
    report_parser.add_argument(
        "--to", help="write Parquet to this new folder instead of printing"
    )
    subparsers.add_parser("reports", help="List the standard reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "reports":
        for name, report in standard_reports().items():
            print(f"{name}: {report.summary}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("geoterms").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or geoterms.build_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        parser.error(str(exc))
