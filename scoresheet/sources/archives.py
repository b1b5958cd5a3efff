"""Read plain or Zstandard-compressed PGN archives from a table of file contents or from storage.

Compression is detected from magic bytes, because file extensions are unreliable. Uncompressed
files in storage are read by Spark's text source (see ``plain_text``). For all other input,
executors decompress the bytes into record-aligned segments (see ``decoding``), and Spark splits,
cleans and numbers the records. Results are independent of compression, framing and partitioning.

    archives = Archives.at(spark, "s3a://bucket/archives").screen(output, decoding.GAMES)
    archives.records()
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoresheet.functions.tags import GAME_START
from scoresheet.functions.text import (
    decode_utf8,
    remove_replacement_chars,
    matches,
    normalize_line_endings,
)
from scoresheet.operators.lookup import join_lookup
from scoresheet.operators.ordering import group_offsets
from scoresheet.operators.records import as_archive_lines, split_records
from scoresheet.sources import decoding, plain_text
from scoresheet.sources.listing import LISTING_SCHEMA, list_files
from scoresheet.sources.storage import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    write_table,
)
from scoresheet.sources.tables import load_table

cloudpickle.register_pickle_by_value(decoding)

log = logging.getLogger(__name__)

MIN_PART_BYTES = 1 << 20
MAX_PART_BYTES = 64 << 20
# Below this uncompressed part size, a shuffle costs more than it saves.
MIN_SPREAD_BYTES = 16 << 20
LINES_PER_TASK = 500_000

_NO_LIMIT = 2**30
_LINES_PER_GAME = 32

CHECKED_PART_SCHEMA = (
    "file_id bigint, file_name string, size_bytes bigint, modified_ns bigint, part_start bigint, "
    "text_bytes bigint, records bigint, problem string"
)
_PART_SCHEMA = f"{LISTING_SCHEMA}, file_id bigint, compressed boolean, blank boolean, part_start bigint"
_FILE_SCHEMA = "file_id bigint, file_name string, size_bytes bigint, compressed boolean"
_SEGMENT_SCHEMA = (
    "file_id bigint, size_bytes bigint, part_start bigint, segment int, "
    "records_before bigint, data binary"
)


@dataclass(frozen=True)
class Archives:
    """A set of archive files, with one row per independently decodable byte range (part).

    Scanning a corrupt file fails the job; call ``screen`` first to exclude such files.
    """

    parts: DataFrame
    # Set explicitly for files in storage, since Spark cannot estimate the work from path rows.
    tasks: int | None = None
    spread: bool = False
    # The record format counted in the ``records`` column of compressed parts.
    counted: decoding.Unit | None = None

    @classmethod
    def of(cls, files_df: DataFrame) -> Archives:
        """Create archives from a DataFrame of ``file_id``, ``file_name`` and ``file_bytes``."""
        size = F.octet_length("file_bytes").cast("long")
        magic = F.hex(F.substring("file_bytes", 1, 4))
        parts = files_df.select(
            "file_id",
            "file_name",
            "file_bytes",
            size.alias("size_bytes"),
            matches(magic, decoding.ZSTD_MAGIC_PATTERN).alias("compressed"),
            F.lit(0).cast("long").alias("part_start"),
            size.alias("part_end"),
        )
        return cls(parts)

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, part_bytes: int | None = None
    ) -> Archives:
        """Load a file, directory or glob, assigning ``file_id`` 1, 2, ... in path order."""
        files_df = list_files(spark, path).withColumn("file_id", F.col("file_number"))
        return cls.listed(files_df, part_bytes)

    @classmethod
    def from_the_start(cls, spark: SparkSession, path: str) -> Archives:
        """Like ``at``, but leave files unsplit so that a limited scan reads only what it needs."""
        return replace(cls.at(spark, path, part_bytes=1 << 62), spread=True)

    @classmethod
    def listed(cls, files_df: DataFrame, part_bytes: int | None = None) -> Archives:
        """Create archives from the output of ``list_files``.

        Files are split into parts of about ``part_bytes`` stored bytes: plain files at any offset,
        compressed files at frame boundaries. A single frame cannot be split across tasks.
        """
        files_df, totals = materialize_with_metrics(files_df, size=F.sum("size_bytes"))
        size = totals["size"] or 0
        cores = files_df.sparkSession.sparkContext.defaultParallelism
        task_bytes = min(
            max(math.ceil(size / (2 * cores)), MIN_PART_BYTES), MAX_PART_BYTES
        )
        num_tasks = max(1, math.ceil(size / task_bytes))
        step = F.lit(part_bytes or task_bytes)
        start_offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), step.cast("long")
        )
        ranges = files_df.withColumn("part_start", F.explode(start_offsets)).withColumn(
            "part_end", F.least(F.col("part_start") + step, F.col("size_bytes"))
        )
        parts = cls(ranges, num_tasks)._apply(decoding.find_start, _PART_SCHEMA)

        # A start offset is valid only if the preceding frames end exactly there. Dropping one
        # extends the previous part, which must then be revalidated.
        file_window = Window.partitionBy("file_id").orderBy("part_start")
        part_end = F.coalesce(F.lead("part_start").over(file_window), "size_bytes")
        prev_end = F.max("frames_end").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        while True:
            scanned = cls(parts.withColumn("part_end", part_end), num_tasks)._apply(
                decoding.find_end, f"{_PART_SCHEMA}, part_end bigint, frames_end bigint"
            )
            parts, metrics = materialize_with_metrics(
                scanned.withColumn(
                    "inside", F.zeroifnull(prev_end) > F.col("part_start")
                ),
                inside=F.count_if("inside"),
            )
            parts = parts.where(~F.col("inside")).drop("frames_end", "inside")
            if not metrics["inside"]:
                return cls(parts, num_tasks)

    def screen(self, output: str, counting: decoding.Unit | None = None) -> Archives:
        """Filter out truncated or corrupt files and report them under ``output``.

        For files in storage, set ``counting`` to the record format the next scan will number.
        Records are then counted during validation, saving that scan a decompression pass.
        """

        def write_results(checked_df: DataFrame) -> DataFrame:
            results_df = materialize(checked_df) if counting else checked_df
            corrupt_df = write_table(
                results_df.where(is_corrupt()), f"{output}/unreadable_files"
            )
            return results_df if counting else corrupt_df

        return self.screen_into(write_results, counting)

    def screen_into(
        self,
        sink: Callable[[DataFrame], DataFrame],
        counting: decoding.Unit | None = None,
    ) -> Archives:
        """Like ``screen``, but ``sink`` stores the corrupt parts (all parts when ``counting``).

        The same pass measures uncompressed sizes to detect skew. A part larger than the per-core
        average would be a straggler, so later scans repartition the segments before parsing them.
        """
        counting = counting if self.tasks else None
        compressed_only = replace(self, parts=self._without_plain_bytes())
        checked_df, observation = observe_metrics(
            compressed_only._apply(
                partial(decoding.verify, unit=counting), CHECKED_PART_SCHEMA
            ),
            damaged=F.count_if(is_corrupt()),
            example=F.min(F.when(is_corrupt(), F.col("file_name"))),
            total=F.zeroifnull(F.sum("text_bytes")),
            largest=F.zeroifnull(F.max("text_bytes")),
        )
        checked_df = sink(checked_df)
        metrics, parts = observation.get, self.parts
        if metrics["damaged"]:
            log.warning(
                "unreadable archive parts: %(damaged)d, such as in %(example)s", metrics
            )
            parts = parts.join(checked_df.where(is_corrupt()), "file_id", "left_anti")
        if counting:
            keys = ["file_id", "part_start"]
            parts = materialize(
                parts.drop("records").join(checked_df.select(*keys, "records"), keys)
            )
        bytes_per_core = (
            metrics["total"] / parts.sparkSession.sparkContext.defaultParallelism
        )
        is_skewed = metrics["largest"] > max(bytes_per_core, MIN_SPREAD_BYTES)
        return replace(self, parts=parts, spread=is_skewed, counted=counting)

    def lines(self, errors: str = "replace", limit: float = math.inf) -> DataFrame:
        """Return one row per line: ``file_id``, ``line_number`` and ``raw_pgn_line``.

        LF, CRLF and CR all end a line. Invalid UTF-8 is replaced with U+FFFD, or dropped if
        ``errors="ignore"``. If ``limit`` is set, decoding stops at that line number.
        """

        def decode(archives: Archives) -> DataFrame:
            return _explode_lines(
                archives._segments(decoding.LINES, limit=limit), errors, limit
            )

        if limit < math.inf:
            return decode(self)
        return self._read(
            partial(plain_text.lines, ignore_errors=_should_ignore_errors(errors)),
            decode,
        )

    def first_lines(self, limit: int) -> DataFrame:
        """Return the first ``limit`` lines across all files, numbered globally and in order.

        Sorting is done on segments, before they are exploded into lines.
        """
        counts, metrics = materialize_with_metrics(
            self.line_counts(limit), lines=F.zeroifnull(F.sum("lines"))
        )
        offsets = group_offsets(counts, "file_id", "lines").where(
            F.col("offset") < limit
        )
        parts = join_lookup(self.parts, offsets, "file_id", "inner")
        segments = replace(self, parts=parts, spread=False)._segments(
            decoding.LINES, limit=limit
        )
        num_tasks = min(metrics["lines"], limit) // LINES_PER_TASK + 1
        partition_id = (F.col("records_before") / LINES_PER_TASK).cast("int")
        sorted_df = segments.repartitionById(
            num_tasks, partition_id
        ).sortWithinPartitions("records_before")
        return _explode_lines(sorted_df, "replace", limit)

    def unordered_lines(self) -> DataFrame:
        """Return ``file_id``, ``size_bytes`` and ``raw_pgn_line`` (null for an empty file)."""

        def decode(archives: Archives) -> DataFrame:
            segments = _with_text(archives._segments(decoding.LINES, numbered=False))
            line = F.explode_outer(F.split("text", "\n"))
            return segments.select("file_id", "size_bytes", line.alias("raw_pgn_line"))

        return self._read(plain_text.unordered_lines, decode)

    def lines_needed(
        self, select_rows: Callable[[DataFrame], DataFrame], count: int
    ) -> int:
        """Find a line limit within which each file yields ``count`` selected rows or ends.

        ``select_rows`` derives rows from a DataFrame of lines. No row may depend on later lines.
        """
        limit = _LINES_PER_GAME * (count + 1)
        while True:
            lines = as_archive_lines(self.lines(limit=limit))
            satisfied = (
                select_rows(lines)
                .groupBy("archive_id")
                .count()
                .where(F.col("count") >= count)
            )
            truncated = lines.where(F.col("line_pos") == limit)
            if truncated.join(satisfied, "archive_id", "left_anti").isEmpty():
                return limit
            limit *= 16

    def stretches(self, limit: float = math.inf) -> DataFrame:
        """Return ``file_id``, ``text`` and ``place`` (position in the file) for each segment.

        Text is split only before ``[Event "``. If ``limit`` is set, decoding stops at the first
        segment boundary after that line.
        """
        segments = _with_text(
            self._segments(decoding.EVENT_LINES, limit < math.inf, limit)
        )
        return segments.select(
            "file_id", F.struct("part_start", "segment").alias("place"), "text"
        )

    def invalid_lines(self) -> DataFrame:
        """Return ``file_id``, ``line_number`` and ``line_bytes`` for lines with invalid UTF-8."""
        segments = self._segments(decoding.LINES).where(~_is_utf8(F.col("data")))
        # Latin-1 maps bytes to characters one to one, so splitting preserves invalid bytes.
        lines = F.split(normalize_line_endings(F.decode("data", "ISO-8859-1")), "\n")
        return (
            _explode_numbered(segments, lines, "line_number", "line_bytes")
            .withColumn("line_bytes", F.encode("line_bytes", "ISO-8859-1"))
            .where(~_is_utf8(F.col("line_bytes")))
        )

    def line_counts(self, limit: float = math.inf) -> DataFrame:
        """Count ``lines`` per ``file_id`` without transferring text; exact only up to ``limit``."""
        counts = self._counts(decoding.LINES, limit)
        return counts.groupBy("file_id").agg(F.sum("records").alias("lines"))

    def game_counts(self) -> DataFrame:
        """Count ``games`` per ``file_id`` without transferring text."""
        return (
            self._counts(decoding.GAMES)
            .groupBy("file_id")
            .agg(F.sum("records").alias("games"))
        )

    def blocks(self) -> DataFrame:
        """Return ``file_id`` and ``block_text`` for non-empty blocks delimited by a double LF."""
        segments = self._segments(decoding.BLOCKS, numbered=False)
        return segments.select(
            "file_id", F.explode(_split_blocks()).alias("block_text")
        )

    def header_blocks(self, numbered: bool = True) -> DataFrame:
        """Return ``file_id`` and ``block_text`` for each block that starts a game.

        If ``numbered``, include ``header_number``, which needs a counting pass over split files.
        """
        segments = self._segments(decoding.HEADER_BLOCKS, numbered)
        headers = _explode_numbered(
            segments, _split_blocks(), "header_number", "block_text"
        )
        return headers if numbered else headers.drop("header_number")

    def game_texts(self, errors: str = "replace") -> DataFrame:
        """Return ``file_id``, ``game_number`` and ``game_text`` (the game's lines joined by LF).

        A game runs from one Event line to the next; text before a file's first game is dropped.
        """
        unit = decoding.GAMES_IGNORING_ERRORS if errors == "ignore" else decoding.GAMES
        return _games(self._segments(unit), errors)

    def records(self, errors: str = "replace") -> DataFrame:
        """Return one row per game: ``file_id``, ``game_number``, ``header`` and ``movetext``."""
        read_plain = partial(
            plain_text.game_texts, ignore_errors=_should_ignore_errors(errors)
        )
        return split_records(
            self._read(read_plain, lambda archives: archives.game_texts(errors))
        )

    def headers(self) -> DataFrame:
        """Return ``file_id`` and ``header`` as in ``records``, dropping most movetext early."""
        games = self._read(
            partial(plain_text.game_texts, ignore_errors=False),
            lambda archives: _games(
                archives._segments(decoding.GAME_HEADERS, numbered=False)
            ),
        )
        return split_records(games).select("file_id", "header")

    def inspect(self) -> DataFrame:
        """Return one row per part with a digest of its raw bytes and its encoding metadata."""
        return self._apply(
            decoding.inspect,
            f"{_FILE_SCHEMA}, part_start bigint, digest string, readable boolean, "
            "text_bytes bigint, valid_utf8 boolean, has_bom boolean, has_crlf boolean",
        )

    def _read(
        self,
        read_plain: Callable[[DataFrame], DataFrame],
        decode: Callable[[Archives], DataFrame],
    ) -> DataFrame:
        """Use ``read_plain`` for files Spark's text source supports and ``decode`` for the rest."""
        is_compatible = plain_text.is_text_source_compatible()
        if not self.tasks or self.parts.where(is_compatible).isEmpty():
            return decode(self)
        plain_df = read_plain(
            self.parts.where(is_compatible & (F.col("part_start") == 0))
        )
        remaining = replace(self, parts=self.parts.where(~is_compatible))
        return (
            plain_df
            if remaining.parts.isEmpty()
            else plain_df.unionByName(decode(remaining))
        )

    def _apply(self, step: Callable, schema: str) -> DataFrame:
        parts = self.parts.repartition(self.tasks) if self.tasks else self.parts
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return parts.mapInArrow(
            partial(decoding.over_parts, step=step, schema=arrow_schema), schema
        )

    def _without_plain_bytes(self) -> DataFrame:
        if "file_bytes" not in self.parts.columns:
            return self.parts
        return self.parts.withColumn(
            "file_bytes", F.when(F.col("compressed"), F.col("file_bytes"))
        )

    def _counts(self, unit: decoding.Unit, limit: float = math.inf) -> DataFrame:
        step = partial(decoding.segments, unit=unit, counted=True, limit=limit)
        schema = "file_id bigint, part_start bigint, records bigint"
        if unit != self.counted:
            return self._apply(step, schema)
        precomputed = self.parts.where("compressed").select(
            "file_id", "part_start", "records"
        )
        plain = replace(self, parts=self.parts.where(~F.col("compressed")))
        return (
            precomputed
            if plain.parts.isEmpty()
            else precomputed.union(plain._apply(step, schema))
        )

    def _with_records_before(self, unit: decoding.Unit, limit: float) -> Archives:
        """Add ``records_before``, the number of records in earlier parts of the same file."""
        non_final = replace(
            self, parts=self.parts.where(F.col("part_end") < F.col("size_bytes"))
        )
        keys = ["file_id", "part_start"]
        counts = (
            non_final._counts(unit, limit)
            .groupBy(*keys)
            .agg(F.sum("records").alias("records"))
        )
        file_window = Window.partitionBy("file_id").orderBy("part_start")
        offset = F.sum("records").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        parts = self.parts.drop("records").join(counts, keys, "left")
        return replace(self, parts=parts.withColumn("records_before", offset))

    def _segments(
        self, unit: decoding.Unit, numbered: bool = True, limit: float = math.inf
    ) -> DataFrame:
        source = (
            self._with_records_before(unit, limit) if numbered and self.tasks else self
        )
        step = partial(decoding.segments, unit=unit, counted=numbered, limit=limit)
        segments = source._apply(step, _SEGMENT_SCHEMA)
        return (
            segments.repartition("file_id", "part_start", "segment")
            if self.spread
            else segments
        )


def is_corrupt() -> Column:
    """Return whether a checked part failed to decompress."""
    return F.col("problem").isNotNull()


def load_archives(spark: SparkSession, data_dir: str) -> Archives:
    """Load archives from the ``archive_files`` table in ``data_dir``."""
    return Archives.of(load_table(spark, data_dir, "archive_files"))


def _should_ignore_errors(errors: str) -> bool:
    if errors not in ("replace", "ignore"):
        raise ValueError(f"errors must be 'replace' or 'ignore', not {errors!r}")
    return errors == "ignore"


def _with_text(segments: DataFrame, errors: str = "replace") -> DataFrame:
    """Add ``text``: a segment's lines joined by LF, or null if the segment is empty."""
    data = F.col("data")
    text = normalize_line_endings(F.col("text"))
    terminator_length = (
        F.when(F.endswith(data, F.lit(b"\r\n")), 2)
        .when(F.substring(data, -1, 1).isin(b"\n", b"\r"), 1)
        .otherwise(0)
    )
    body = F.substring(data, 1, F.octet_length(data) - terminator_length)
    decoded = segments.withColumn(
        "text", F.when(F.octet_length(data) > 0, decode_utf8(body))
    )
    return decoded.withColumn(
        "text",
        remove_replacement_chars(text) if _should_ignore_errors(errors) else text,
    )


def _explode_lines(segments: DataFrame, errors: str, limit: float) -> DataFrame:
    line_array = F.split("text", "\n")
    lines = _explode_numbered(
        _with_text(segments, errors), line_array, "line_number", "raw_pgn_line"
    )
    return lines.where(F.col("line_number") <= limit)


def _games(segments: DataFrame, errors: str = "replace") -> DataFrame:
    game_array = F.slice(
        F.split(F.concat(F.lit("\n"), "text"), r"\n\[Event "), 2, _NO_LIMIT
    )
    games = _explode_numbered(
        _with_text(segments, errors), game_array, "game_number", "game_text"
    )
    return games.withColumn("game_text", F.concat(F.lit(GAME_START), "game_text"))


def _explode_numbered(
    segments: DataFrame, pieces: Column, number: str, value_col: str
) -> DataFrame:
    """Explode each segment's ``pieces`` array, numbering rows from ``records_before + 1``."""
    exploded = segments.select(
        "file_id", "records_before", F.posexplode(pieces).alias("at", value_col)
    )
    position = F.col("records_before") + F.col("at") + 1
    return exploded.select("file_id", position.alias(number), value_col)


def _split_blocks() -> Column:
    return F.array_remove(F.split(decode_utf8(F.col("data")), "\n\n"), "")


def _is_utf8(data: Column) -> Column:
    return F.is_valid_utf8(data.cast("string"))
