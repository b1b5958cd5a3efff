"""Load, check and analyse archives of chess games with Spark.

ARCHIVES is a file, a folder or a glob of plain or Zstandard PGN. The exit status is 1 for bad
arguments or missing input, 2 if no game qualifies and 3 if a job's counts do not add up.
"""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import NoReturn

from pandas import Timedelta
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet import catalog
from scoresheet.errors import CountMismatchError, NoGamesError
from scoresheet.operators.headers import register_view
from scoresheet.operators.rating_pairs import extract_rating_pairs, rating_tags
from scoresheet.operators.records import as_archive_lines
from scoresheet.plans import exports, loading, profiling, quality, reports
from scoresheet.session import create_session
from scoresheet.sources import decoding
from scoresheet.sources.archives import Archives
from scoresheet.sources.listing import list_files
from scoresheet.sources.storage import job_folder, write_table
from scoresheet.streaming.archives import watch_archives

EXIT_STATUS = {
    FileNotFoundError: 1,
    AnalysisException: 1,
    NoGamesError: 2,
    CountMismatchError: 3,
}


def _open_archives(
    spark: SparkSession, args: Namespace, counting: decoding.Unit | None = None
) -> Archives:
    output = job_folder(spark, args.output, args.command)
    return Archives.at(spark, args.archives).screen(output, counting)


def _read_lines(
    spark: SparkSession, args: Namespace, errors: str = "replace"
) -> DataFrame:
    return as_archive_lines(_open_archives(spark, args, decoding.LINES).lines(errors))


def _open_archives_for_head(spark: SparkSession, args: Namespace) -> Archives:
    """The archives for a command that needs only their first lines."""
    if args.no_check:
        return Archives.from_the_start(spark, args.archives)
    return _open_archives(spark, args, decoding.LINES)


def _show(rows: DataFrame, args: Namespace, *order: str) -> None:
    """Print ``rows``. Where they are about single files, add each file's path."""
    if order and order[0] in ("file_id", "archive_id"):
        files = list_files(rows.sparkSession, args.archives)
        rows = rows.join(
            files.select(F.col("file_number").alias(order[0]), "path"), order[0]
        )
    (rows.orderBy(*order) if order else rows).show(args.show, truncate=False)


def _print_export_summary(export: exports.Export, what: str) -> None:
    print(f"{export.written} {what} written to {export.path}")


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write and print the four reports on how White fares."""
    minimums = {
        "min_bracket_games": args.min_bracket,
        "min_opening_games": args.min_opening,
    }
    reports.report_on_archives(spark, args.archives, args.output, args.by, **minimums)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the view "games" of finished, enriched games."""
    register_view(reports.archive_features(_open_archives(spark, args), args.by))
    _show(spark.sql(args.query), args)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Print each file's size, lines, games, mean White rating and most common opening."""
    _show(profiling.profile_archives(_open_archives(spark, args)), args, "file_id")


def _head(spark: SparkSession, args: Namespace) -> None:
    """Print each file's first lines without reading the rest."""
    lines = Archives.from_the_start(spark, args.archives).lines(limit=args.lines)
    _show(lines, args, "file_id", "line_number")


def _tail(spark: SparkSession, args: Namespace) -> None:
    """Print each file's last lines with their line numbers."""
    _show(
        profiling.tail_lines(_read_lines(spark, args), args.lines),
        args,
        "archive_id",
        "line_number",
    )


def _tag(spark: SparkSession, args: Namespace) -> None:
    """Print a tag's most common values, its first values or its mean."""
    if args.first is not None:
        archives = _open_archives_for_head(spark, args)
        limit = archives.lines_needed(
            lambda rows: profiling.tag_values(rows, args.tag), args.first
        )
        lines = as_archive_lines(archives.lines(limit=limit))
        _show(
            profiling.peek_tag(lines, args.tag, args.first),
            args,
            "archive_id",
            "occurrence",
        )
    elif args.mean:
        _show(
            profiling.tag_means(_read_lines(spark, args), [args.tag]),
            args,
            "archive_id",
        )
    else:
        _show(
            profiling.top_tag_values(_read_lines(spark, args), args.tag, args.top),
            args,
            "rank",
        )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Check files for misleading names, damage, invalid text and copies."""
    findings = quality.check_integrity(Archives.at(spark, args.archives), args.output)
    _show(write_table(findings, f"{args.output}/integrity"), args, "file_id")


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Explain each file's gap between its raw games and those that reach the reports."""
    blocks = (
        _open_archives(spark, args).blocks().withColumnRenamed("file_id", "archive_id")
    )
    _show(quality.reconcile_counts(blocks), args, "archive_id")


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Write all games as seven-column CSV."""
    if args.by == "line":
        export = exports.convert_by_line(
            _read_lines(spark, args, "ignore"), args.output, args.bare_moves
        )
    else:
        archives = _open_archives(spark, args, decoding.GAMES_IGNORING_ERRORS)
        export = exports.convert_by_record(archives, args.output, args.bare_moves)
    _print_export_summary(export, "games")


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write the results and ratings of the first games as CSV."""
    archives = _open_archives_for_head(spark, args)
    limit = archives.lines_needed(
        lambda lines: extract_rating_pairs(
            rating_tags(lines, args.strict), args.strict
        ),
        args.limit,
    )
    if args.strict:
        export = exports.sample_ratings_per_file(
            archives, args.output, args.limit, limit
        )
    else:
        lines = as_archive_lines(archives.lines(limit=limit))
        export = exports.sample_ratings(lines, args.output, args.limit)
    _print_export_summary(export, "games")


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Write numbered, shortened raw lines as CSV."""
    archives = _open_archives_for_head(spark, args)
    _print_export_summary(
        exports.preview_lines(archives, args.output, args.limit, args.width), "lines"
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load seven-column CSV exports into a typed table, setting malformed lines aside."""
    lines = spark.read.text(args.csv).select(F.monotonically_increasing_id(), "value")
    loaded = loading.load_exports(lines.toDF("line_id", "csv_line"), args.output)
    _show(loaded.groupBy("status").count(), args, "status")


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Load the files that are not yet in the typed game table."""
    added = loading.StagedGames(spark, args.output).load_path(args.archives)
    print(f"{added.count()} games added to {args.output}")


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load files into the typed game table as they arrive, keeping totals per time category."""
    _show(
        watch_archives(spark, args.archives, args.output, args.every),
        args,
        "time_category",
    )


def _resplit(spark: SparkSession, args: Namespace) -> None:
    """Rewrite archives as splittable text, one folder per day."""
    _show(
        loading.resplit_by_day(_open_archives(spark, args), args.output),
        args,
        "game_date",
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a job over the tables of a data folder; "jobs" lists them."""
    job = catalog.jobs()[args.job]
    options = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    rows = job(spark, args.data_dir, **options)
    _show(write_table(rows, f"{args.output}/result") if args.output else rows, args)


class _ArgumentParser(ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.exit(1, f"{self.format_usage()}{self.prog}: {message}\n")


def _count(text: str) -> int:
    if not (text.isascii() and text.isdigit()):
        raise ArgumentTypeError(f"{text!r} is not a whole number of zero or more")
    return int(text)


def _build_parser() -> ArgumentParser:
    parser = _ArgumentParser(prog="scoresheet", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *positionals: str) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__[1:], help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for name in positionals:
            sub.add_argument(name, metavar=name.upper())
        if "output" not in positionals:
            sub.add_argument(
                "--output", help="where to write; by default under spark.checkpoint.dir"
            )
        sub.add_argument(
            "--show", type=_count, default=100, metavar="ROWS", help="rows to print"
        )
        return sub

    report = command(_report, "archives", "output")
    sql = command(_sql, "archives", "query")
    report.add_argument("--min-bracket", type=_count, default=reports.MIN_BRACKET_GAMES)
    report.add_argument("--min-opening", type=_count, default=reports.MIN_OPENING_GAMES)
    for sub in (report, sql):
        sub.add_argument("--by", choices=("record", "block"), default="record")
    command(_profile, "archives")
    for action in (_head, _tail):
        command(action, "archives").add_argument(
            "-n", "--lines", type=_count, default=30
        )
    tag = command(_tag, "archives", "tag")
    views = tag.add_mutually_exclusive_group()
    views.add_argument("--top", type=_count, default=10)
    views.add_argument("--first", type=_count)
    views.add_argument("--mean", action="store_true")
    command(_check, "archives", "output")
    command(_reconcile, "archives")
    convert = command(_convert, "archives", "output")
    convert.add_argument("--by", choices=("record", "line"), default="record")
    convert.add_argument(
        "--bare-moves", action="store_true", help="leave comments out of Moves"
    )
    sample = command(_sample, "archives", "output")
    sample.add_argument("limit", type=_count, metavar="LIMIT")
    sample.add_argument(
        "--strict", action="store_true", help="finished games only, LIMIT per file"
    )
    preview = command(_preview, "archives", "output")
    preview.add_argument("--limit", type=_count, default=exports.PREVIEW_LINES)
    preview.add_argument("--width", type=_count, default=exports.PREVIEW_WIDTH)
    for sub in (tag, sample, preview):
        sub.add_argument(
            "--no-check", action="store_true", help="read no further than is needed"
        )
    command(_load, "csv", "output")
    command(_stage, "archives", "output")
    watch = command(_watch, "archives", "output")
    watch.add_argument(
        "--every", type=Timedelta, help='look again this often, such as "1 minute"'
    )
    command(_resplit, "archives", "output")
    run = command(_run)
    run.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run.add_argument("data_dir", metavar="DATA_DIR")
    commands.add_parser("jobs", help="List the jobs that run over a data folder.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in catalog.jobs().items():
            print(f"{name:35} {job.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scoresheet").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or create_session(), args)
    except tuple(EXIT_STATUS) as error:
        print(f"scoresheet: {error}", file=sys.stderr)
        return next(
            status for kind, status in EXIT_STATUS.items() if isinstance(error, kind)
        )
    return 0
