"""Parse CSV export lines into records and messages, using each file's own header."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.functions.formats import (
    split_csv_line,
    ends_in_quoted_field,
    is_complete_record,
)
from ledgerwatch.operators.frames import with_columns_evaluated_once, union_all
from ledgerwatch.operators.line_breaks import joined_in_blocks, lines_of
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.timeline import MAX, MIN, SUM, Timeline
from ledgerwatch.schemas import CORE_FIELDS, RAW_PAYLOAD

# A quote left open for more lines than this is treated as unmatched.
MAX_RECORD_LINES = 10_000


class ExportLines(NamedTuple):
    """All numbered ``lines`` of a set of exports, with each file's first line repeated in ``headers``."""

    lines: DataFrame
    headers: DataFrame


def parse_table_lines(lines: DataFrame) -> ExportLines:
    """Build `ExportLines` from a columnar table that stores one record per line.

    Line numbers alone bound the header positions, so the header scan can skip all later text.
    """
    header_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    max_header_line_no = header_line_nos.agg(F.max("line_no")).first()[0]
    return ExportLines(
        lines, _first_lines(lines.where(F.col("line_no") <= F.lit(max_header_line_no)))
    )


def parse_file_lines(lines: DataFrame) -> ExportLines:
    """Build `ExportLines` from text files, merging the lines of multiline records with line feeds.

    One scan finds both the headers and the files with multiline records. Even a single large file is processed
    in parallel; tasks shuffle only the lines they cannot resolve locally, such as those at split boundaries.
    An unmatched quote does not cause lines to be merged.
    """
    # Including collect_set makes Spark use hash aggregation. The string aggregate alone would sort every line.
    open_quote_flags = F.collect_set(ends_in_quoted_field(F.col("line_text")))
    files = checkpointed(
        _first_lines(lines, F.array_max(open_quote_flags).alias("is_torn"))
    )
    headers, multiline_starts = (
        files.where(F.col("is_torn") == flag).drop("is_torn") for flag in (False, True)
    )
    if multiline_starts.isEmpty():
        return ExportLines(lines, headers)
    multiline_files = LookupTable(
        multiline_starts.select("file_name", F.col("line_no").alias("header_no")),
        "file_name",
    )
    # A shuffle join would lose the line order, so defer it until the lines are grouped into blocks.
    ordered_lines = (
        multiline_files.attach(lines, "semi") if multiline_files.is_small else lines
    )
    blocks = multiline_files.attach(
        checkpointed(joined_in_blocks(ordered_lines, MAX_RECORD_LINES)), "semi"
    )
    reassembled = checkpointed(_rejoined(checkpointed(lines_of(blocks, "undecided"))))
    # Tasks cannot tell whether a line is the first in its file, so headers are among the undecided lines.
    reassembled_headers = (
        multiline_files.attach(reassembled)
        .where("line_no = header_no")
        .drop("header_no")
    )
    all_lines = union_all(
        [
            multiline_files.attach(lines, "anti"),
            lines_of(blocks, "records"),
            reassembled,
        ]
    )
    return ExportLines(all_lines, headers.unionByName(reassembled_headers))


def export_records(exports: ExportLines) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the raw text of the core fields for each record.

    Empty cells become empty strings. Cells missing from the line or the header become null.
    """
    fields = [
        F.get("cells", F.col("positions")[index]).alias(name)
        for index, name in enumerate(CORE_FIELDS)
    ]
    return _join_headers(exports, F.lit(RAW_PAYLOAD.names)).select(
        "file_name", "line_no", *fields
    )


def export_messages(exports: ExportLines) -> DataFrame:
    """Serialize each record as a JSON ``payload`` keyed by all of its file's header names."""
    values = F.transform("positions", lambda position: F.get("cells", position))
    payload = F.to_json(F.map_from_arrays("names", values)).cast("binary")
    return _join_headers(exports, F.array_distinct("headings")).select(
        payload.alias("payload")
    )


def _first_lines(lines: DataFrame, *aggregates: Column) -> DataFrame:
    first_line_aggs = [
        F.min("line_no").alias("line_no"),
        F.min_by("line_text", lines["line_no"]).alias("line_text"),
    ]
    return lines.groupBy("file_name").agg(*first_line_aggs, *aggregates)


def _join_headers(exports: ExportLines, names: Column) -> DataFrame:
    """Return each non-empty data line with its parsed ``cells`` and the header ``positions`` of ``names``."""
    positions = F.transform(
        names, lambda name: F.array_position("headings", name).cast("int") - 1
    )
    headers = with_columns_evaluated_once(
        exports.headers, headings=split_csv_line(F.col("line_text"))
    ).select(
        "file_name",
        F.col("line_no").alias("header_no"),
        names.alias("names"),
        positions.alias("positions"),
    )
    non_empty_lines = LookupTable(headers, "file_name").attach(
        exports.lines.where(F.col("line_text") != "")
    )
    records = non_empty_lines.where(F.col("line_no") > F.col("header_no"))
    return with_columns_evaluated_once(
        records, cells=split_csv_line(F.col("line_text"))
    )


def _rejoined(lines: DataFrame) -> DataFrame:
    """Merge each record's lines into one row, keeping the first line's number."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
        "parts"
    )
    records = _with_record_ends(lines).groupBy("file_name", "end").agg(sorted_parts)
    text = F.array_join("parts.line_text", "\n")
    merged = F.array(
        F.struct(F.col("parts")[0]["line_no"].alias("line_no"), text.alias("line_text"))
    )
    is_multiline_record = ends_in_quoted_field(
        F.col("parts")[0]["line_text"]
    ) & is_complete_record(text)
    return records.select(
        "file_name",
        F.inline(F.when(is_multiline_record, merged).otherwise(F.col("parts"))),
    )


def _with_record_ends(lines: DataFrame) -> DataFrame:
    """Add ``end``, a grouping key shared by all lines of the same record.

    Whether a line ends inside quotes may depend on whether it started inside them. Each line preserves, toggles
    or sets that state, so the current state is the last one set, inverted once per toggling line since.
    """
    text = F.col("line_text")
    position = F.col("position")
    lines = with_columns_evaluated_once(
        lines,
        opens=ends_in_quoted_field(text),
        stays_open=ends_in_quoted_field(F.concat(F.lit('"'), text)),
    )
    forward_timeline = Timeline.plan(sample_for_skew(lines), ["file_name"], ["line_no"])
    # Each line adds 2 to the position, or 3 if it toggles the state, so position parity tracks the toggles.
    toggles = (F.col("opens") & ~F.col("stays_open")).cast("int")
    positioned = forward_timeline.running(lines, "position", SUM, 2 + toggles)
    reset_marker = F.when(
        F.col("opens") == F.col("stays_open"),
        2 * position + (position + F.col("opens").cast("int")) % 2,
    )
    with_state = checkpointed(
        forward_timeline.running(positioned, "last_set", MAX, reset_marker).withColumn(
            "from_end", -position
        )
    )
    reverse_timeline = Timeline.plan(
        sample_for_skew(with_state), ["file_name"], ["from_end"]
    )
    with_ends = reverse_timeline.running(
        with_state,
        "end",
        MIN,
        F.when((F.zeroifnull("last_set") + position) % 2 == 0, position),
    )
    is_within_limit = F.col("end") - position <= 3 * MAX_RECORD_LINES
    return with_ends.withColumn(
        "end", F.when(is_within_limit, F.col("end")).otherwise(position)
    )
