"""Read and write CSV exports at ``<folder>/<table>.csv``, a single file or a directory of files.

Files are UTF-8 with a header line and LF or CRLF line endings. They are read in splits regardless
of size. Spark's ``multiLine`` mode would read a whole file in one task and let an unclosed quote
consume the following rows, so multiline records are reassembled here instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_repeat,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    format_string,
    get,
    inline,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unix_micros,
    when,
)

from reelstar.functions.clock import timestamp_ntz_from_micros
from reelstar.operators.frames import union_all
from reelstar.operators.joins import broadcast_if_small, lookup_join
from reelstar.schemas import SOURCE_TABLES, TEXT
from reelstar.sources.csv_records import (
    FIRST_OF_SEVERAL_LINES,
    LAST_OF_SEVERAL_LINES,
    parse_records,
)
from reelstar.sources.scratch import materialize

# Only text columns can contain line breaks, so records in other tables are always single-line.
TEXT_TABLES = tuple(
    table
    for table, fields in SOURCE_TABLES.items()
    if any(field.type == TEXT for field in fields)
)

# Line breaks in a valid record are bounded by the combined maximum length of its text fields.
_MAX_LINE_BREAKS = max(
    sum(field.max_length or 0 for field in fields) for fields in SOURCE_TABLES.values()
)

# With these options Spark's CSV reader skips the header and blank lines and returns the rest as is.
_RAW_LINE_OPTIONS = {"header": True, "sep": "\x1f", "quote": "", "mode": "FAILFAST"}
_BLANK_LINE_PATTERN = r"\A[\x00-\x20]*+\z"

_LANDED_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}

# Raw lines are mostly digits, which the default codec compresses poorly.
_LINE_COMPRESSION = "zstd"

_FILE_KEY = ["table_name", "file_name"]
_SPLIT_KEY = [*_FILE_KEY, "split"]
_LINE_KEY = [*_FILE_KEY, "line_no"]
_UNNUMBERED_LINE_KEY = ["table_name", "read_order"]


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip through ``read_csv``."""
    # Casting preserves the microseconds that the writer's default timestamp format would truncate.
    string_df = df.select([col(column).cast("string") for column in df.columns])
    string_df.write.csv(
        path,
        header=True,
        compression=compression,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_records(spark: SparkSession, folder: str, tables: Sequence[str]) -> DataFrame:
    """Read every record in the tables' exports, with its ``file_name`` and first ``line_no``.

    The output columns match ``parse_records``. A line that is not part of a valid record, even a
    blank one, becomes its own record with an error ``reason``, and parsing resumes on the next line.
    """
    lines = _add_line_numbers(_read_lines(spark, folder, tables))
    # Without text columns only a table's header can span lines, so later lines are never merged.
    may_span = col("table_name").isin(*TEXT_TABLES) | (
        col("line_no") <= _MAX_LINE_BREAKS + 1
    )
    candidates = _concat_record_lines(lines.filter(may_span)).withColumn(
        "raw_line", _strip_trailing_cr("text")
    )
    valid_spans = parse_records(candidates, tables).filter(
        isnull("reason") | (col("first_line") == 1)
    )
    multiline = materialize(_drop_overlapping_spans(valid_spans))
    consumed_lines = broadcast_if_small(
        multiline.select(*_FILE_KEY, _explode_line_numbers("line_no"))
    )
    single_line = lookup_join(
        lines.filter(may_span), consumed_lines, _LINE_KEY, "anti"
    ).union(lines.filter(~may_span))
    records = union_all([single_line, multiline.drop("last_line")]).filter(
        col("line_no") != 1
    )
    return parse_records(
        records.withColumn("raw_line", _strip_trailing_cr("raw_line")), tables
    )


def read_csv(spark: SparkSession, folder: str, tables: Sequence[str]) -> DataFrame:
    """Read the tables' exports into one wide, typed DataFrame with a ``table_name`` column.

    Columns are matched by position. The first malformed record, blank line or oversized string
    fails this call or the action that reads the result. The error includes the file and the reason.
    """
    dfs = [
        _read_single_line_records(spark, folder, t)
        for t in tables
        if t not in TEXT_TABLES
    ]
    if text_tables := [table for table in tables if table in TEXT_TABLES]:
        dfs.append(_read_multiline_records(spark, folder, text_tables))
    # Validate in a filter so that column pruning cannot remove the check.
    is_valid = when(isnull("reason"), True).otherwise(
        _raise_parse_error("reason", "raw_line")
    )
    return union_all(dfs).filter(is_valid).drop("file_name", "raw_line", "reason")


def list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the ``path`` and delivery metadata of each file in ``<landing_dir>/<table>/*.csv``.

    Files are not opened. ``landed_at`` is the file's modification time in UTC.
    """
    files = spark.read.load(landing_dir, "binaryFile", **_LANDED_FILE_OPTIONS)
    return files.select(
        col("_metadata.file_path").alias("path"), *_landing_file_columns()
    )


def read_landed_lines(
    spark: SparkSession, landing_dir: str, paths: Sequence[str]
) -> DataFrame:
    """Read numbered raw lines from the landed files in ``paths``, one record per line."""
    lines = spark.read.text(landing_dir, **_LANDED_FILE_OPTIONS)
    selected_lines = lines.filter(col("_metadata.file_path").isin(list(paths)))
    return _add_line_numbers(
        selected_lines.select(*_landing_file_columns(), *_line_position_columns())
    )


def _read_single_line_records(
    spark: SparkSession, folder: str, table: str
) -> DataFrame:
    """Read a table without text columns, which needs no materialization or line numbering."""
    reader = spark.read.schema("value string").options(
        recursiveFileLookup=True, **_RAW_LINE_OPTIONS
    )
    line = col("value")
    blank_lines = _read_text(spark, folder, table).filter(
        (F.ascii(line) <= 32) & line.rlike(_BLANK_LINE_PATTERN)
    )
    dfs = [reader.csv(f"{folder}/{table}.csv"), blank_lines]
    lines = union_all(
        df.select(*_source_columns(table), line.alias("raw_line")) for df in dfs
    )
    return parse_records(lines, [table])


def _read_multiline_records(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> DataFrame:
    """Read tables with text columns. An unbalanced quote merges lines into one malformed record.

    Only header lines and lines of multiline records are grouped, and no line numbers are computed.
    """
    lines = materialize(_read_lines(spark, folder, tables), _LINE_COMPRESSION)
    segments = broadcast_if_small(
        materialize(_build_record_segments(_find_quote_boundaries_by_split(lines)))
    )
    ordered_lines = sort_array(collect_list(struct("split", "read_order", "raw_line")))[
        "raw_line"
    ]
    reassembled = (
        lines.join(segments, _UNNUMBERED_LINE_KEY)
        .groupBy(*_FILE_KEY, "record")
        .agg(
            array_join(ordered_lines, "\n").alias("raw_line"),
            bool_or("is_header").alias("is_header"),
        )
    )
    single_line = lines.join(segments, _UNNUMBERED_LINE_KEY, "anti").withColumn(
        "is_header", lit(False)
    )
    line = _strip_trailing_cr("raw_line").alias("raw_line")
    records = parse_records(
        union_all([single_line, reassembled]).select(*_FILE_KEY, "is_header", line),
        tables,
    )
    is_malformed_multiline = col("reason").eqNullSafe("bad_quotes") & col(
        "raw_line"
    ).contains("\n")
    return records.filter(~col("is_header") | is_malformed_multiline).drop("is_header")


def _find_quote_boundaries_by_split(lines: DataFrame) -> DataFrame:
    """Return each split's ``first`` and ``last`` line and its quote boundaries (``turns``).

    A boundary is a line with an odd number of quotes, which opens or closes a multiline record.
    ``before`` is the number of boundaries in earlier splits of the same file.
    """
    is_boundary = _has_odd_quotes("raw_line")
    running_count = F.sum("n").over(Window.partitionBy(_FILE_KEY).orderBy("split"))
    counts = lines.groupBy(_SPLIT_KEY).agg(count_if(is_boundary).alias("n"))
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.min("read_order").alias("first"),
        F.max("read_order").alias("last"),
        sort_array(collect_list(when(is_boundary, col("read_order")))).alias("turns"),
    )
    return splits.join(
        counts.select(*_SPLIT_KEY, (running_count - col("n")).alias("before")),
        _SPLIT_KEY,
    )


def _build_record_segments(splits: DataFrame) -> DataFrame:
    """Map the lines of headers and multiline records to their ``record`` number in the file.

    A record that is open at either end of a split extends to that end, and has the same number in
    the adjacent split.
    """
    first, prior_boundaries, start, end = map(col, ["first", "before", "start", "end"])
    is_first_split = col("split") == 0
    single_line_header = when(is_first_split & ~array_contains("turns", first), first)
    leading_boundary = array(when(prior_boundaries % 2 == 1, first))
    trailing_boundary = array(
        when((prior_boundaries + size("turns")) % 2 == 1, col("last"))
    )
    boundaries = array_compact(concat(leading_boundary, "turns", trailing_boundary))
    spans = transform("ends", lambda line, i: struct(i, line, get("ends", i + 1)))
    # Fail on an unclosed quote before it pulls the rest of the file into a single task.
    unclosed_quote_error = _raise_parse_error(
        lit("bad_quotes"), lit("a quote stays open for too many lines")
    )
    line_range = when(end - start > _MAX_LINE_BREAKS, unclosed_quote_error).otherwise(
        sequence(start, end)
    )
    return (
        splits.withColumn(
            "ends", concat(array_repeat(single_line_header, 2), boundaries)
        )
        .select(
            *_SPLIT_KEY,
            first,
            prior_boundaries,
            inline(spans).alias("at", "start", "end"),
        )
        .filter(col("at") % 2 == 0)
        .select(
            "table_name",
            shiftright(prior_boundaries + col("at"), 1).alias("record"),
            (is_first_split & (start == first)).alias("is_header"),
            explode(line_range).alias("read_order"),
        )
    )


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each correctly quoted span, ``first_line`` to ``last_line``, into ``text``."""
    may_span = col("table_name").isin(*TEXT_TABLES) | (col("line_no") == 1)
    spans = (
        _find_multiline_candidates(lines)
        .filter(may_span)
        .withColumnRenamed("line_no", "first_line")
    )
    span_lines = broadcast_if_small(
        materialize(spans).select("*", _explode_line_numbers("first_line"))
    )
    ordered_lines = sort_array(collect_list(struct("line_no", "raw_line")))["raw_line"]
    return (
        lookup_join(lines, span_lines, _LINE_KEY)
        .groupBy(*_FILE_KEY, "first_line", "last_line", "contested")
        .agg(array_join(ordered_lines, "\n").alias("text"))
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep every other span in a chain that shares boundary lines, as a sequential parser would."""
    overlap_window = Window.partitionBy(
        *_FILE_KEY, when(~col("contested"), col("first_line"))
    )
    overlap_window = overlap_window.orderBy("first_line")
    overlaps_previous = (
        lag("last_line").over(overlap_window).eqNullSafe(col("first_line"))
    )
    chain_start = F.max(when(~col("follows"), col("number"))).over(overlap_window)
    return (
        spans.withColumns(
            {"follows": overlaps_previous, "number": row_number().over(overlap_window)}
        )
        .withColumn("taken", (col("number") - chain_start) % 2 == 0)
        .filter("taken")
        .select(*_FILE_KEY, "first_line", "last_line", "text")
        .withColumnsRenamed({"first_line": "line_no", "text": "raw_line"})
    )


def _find_multiline_candidates(lines: DataFrame) -> DataFrame:
    """Find lines that could start a multiline record, each with its matching ``last_line``.

    Both lines have an odd number of quotes, and no line between them does. Each boundary line is
    assigned to its own line-number bucket and the previous one, so the next boundary can be found
    within a bounded window. A span is ``contested`` if either end could both open and close a record.
    """
    line = col("raw_line")
    bucket = floor(col("line_no") / _MAX_LINE_BREAKS)
    boundaries = lines.filter(_has_odd_quotes("raw_line")).select(
        *_LINE_KEY,
        line.rlike(FIRST_OF_SEVERAL_LINES).alias("opens"),
        line.rlike(LAST_OF_SEVERAL_LINES).alias("closes"),
        explode(array(bucket, bucket - 1)).alias("stretch"),
    )
    bucket_window = Window.partitionBy(*_FILE_KEY, "stretch").orderBy("line_no")
    return (
        boundaries.withColumn(
            "next", lead(struct("line_no", "opens", "closes")).over(bucket_window)
        )
        .filter((col("stretch") == bucket) & col("opens") & col("next.closes"))
        .filter(col("next.line_no") - col("line_no") <= _MAX_LINE_BREAKS)
        .select(
            *_LINE_KEY,
            col("next.line_no").alias("last_line"),
            (col("closes") | col("next.opens")).alias("contested"),
        )
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Derive a 1-based ``line_no`` per file from ``_line_position_columns`` without sorting lines.

    ``read_order`` is consecutive within a split, so adding one offset per split is enough.
    """
    lines = materialize(lines, _LINE_COMPRESSION)
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.max("read_order").alias("last"), count("*").alias("n")
    )
    running_count = F.sum("n").over(Window.partitionBy(_FILE_KEY).orderBy("split"))
    # Broadcast the offsets to avoid shuffling the lines. One row per split is no more than Spark
    # already holds to plan the scan.
    offsets = materialize(
        splits.select(*_SPLIT_KEY, (running_count - col("last")).alias("shift"))
    )
    lines_with_offsets = lookup_join(lines, broadcast(offsets), _SPLIT_KEY)
    line_no = col("read_order") + col("shift")
    return lines_with_offsets.withColumn("line_no", line_no).drop(
        "split", "read_order", "shift"
    )


def _read_text(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.text(
        f"{folder}/{table}.csv", lineSep="\n", recursiveFileLookup=True
    )


def _read_lines(spark: SparkSession, folder: str, tables: Sequence[str]) -> DataFrame:
    return union_all(
        _read_text(spark, folder, t).select(
            *_source_columns(t), *_line_position_columns()
        )
        for t in tables
    )


def _source_columns(table: str) -> list[Column]:
    return [
        lit(table).alias("table_name"),
        col("_metadata.file_path").alias("file_name"),
    ]


def _landing_file_columns() -> list[Column]:
    return [
        element_at(split("_metadata.file_path", "/"), -2).alias("table_name"),
        col("_metadata.file_name").alias("file_name"),
        timestamp_ntz_from_micros(
            unix_micros("_metadata.file_modification_time")
        ).alias("landed_at"),
    ]


def _line_position_columns() -> list[Column]:
    return [
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("raw_line"),
    ]


def _explode_line_numbers(start_col: str) -> Column:
    return explode(sequence(start_col, "last_line")).alias("line_no")


def _has_odd_quotes(text_col: str) -> Column:
    return (octet_length(text_col) - octet_length(replace(text_col, lit('"')))) % 2 == 1


def _raise_parse_error(reason: Column | str, detail: Column | str) -> Column:
    message = format_string(
        "malformed record in %s (%s): %s", "file_name", reason, detail
    )
    return raise_error(message)


def _strip_trailing_cr(text_col: str) -> Column:
    stripped = left(text_col, length(text_col) - 1)
    return when(col(text_col).endswith("\r"), stripped).otherwise(col(text_col))
