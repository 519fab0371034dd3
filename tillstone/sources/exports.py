"""Read and restore point-of-sale CSV exports: Latin-1 files with a header, whose column order varies by file."""

from __future__ import annotations

import os.path
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    decode,
    encode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    struct,
    to_csv,
    transform,
    url_decode,
    when,
)

from tillstone.functions import csv_fields
from tillstone.operators.joins import skew_safe_join, fits_broadcast
from tillstone.schema import LINE_COLUMNS, STRING, columns
from tillstone.sources import files
from tillstone.workspace import materialize

ENCODING = "ISO-8859-1"

# Maps each invoice line column to its CSV header name.
HEADER_NAMES = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 2_000_000

# Layouts get a higher broadcast threshold because the alternative is shuffling all the raw text.
# With default settings, this covers over a million files.
_LAYOUT_SIZE_FACTOR = 8

_NON_BLANK_PATTERN = r"[^\x00-\x20]"

# These delimiter and quote characters cannot occur in Latin-1, so the CSV reader returns each line as one field.
_WHOLE_LINE_CSV_OPTIONS = {
    "sep": "\ue000",
    "quote": "\ue001",
    "escape": "\ue001",
    "lineSep": "\n",
}


@dataclass(frozen=True)
class ExportFormat:
    """Parsing options for exports that differ from the default format.

    ``time_pattern`` is the Spark datetime pattern for timestamps not in ``yyyy-MM-dd HH:mm:ss`` format, or a
    list of patterns, in which case the first match is used.
    ``multi_line`` allows line breaks inside quoted fields. When enabled, large files cannot be split across
    tasks, and an unclosed quote consumes the following lines instead of being reported.
    """

    time_pattern: str | Sequence[str] | None = None
    multi_line: bool = False

    @property
    def time_patterns(self) -> Sequence[str]:
        """The datetime patterns to try, in order."""
        patterns = self.time_pattern or csv_fields.ISO_PATTERN
        return [patterns] if isinstance(patterns, str) else patterns


DEFAULT_EXPORT_FORMAT = ExportFormat()


def read_exports(
    spark: SparkSession,
    paths: str | Sequence[str],
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
    layouts_df: DataFrame | None = None,
) -> DataFrame:
    """Read export files or directories into one row per non-blank record.

    The columns are ``file_name``, the eight typed line columns, ``defect``, ``raw_line`` and ``layout``. For a
    malformed record, the line columns are null, ``defect`` gives the reason, and ``raw_line`` and ``layout`` let
    :func:`parse_records` reprocess it. For valid records, those three columns are null. Pass the output of
    :func:`read_layouts` as ``layouts_df`` to avoid recomputing it.
    """
    layouts_df = read_layouts(spark, paths) if layouts_df is None else layouts_df
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.options(
        recursiveFileLookup=True, header=True, encoding=ENCODING
    )
    raw_df = (
        _read_multi_line_records(reader, paths, layouts_df)
        if fmt.multi_line
        else _read_single_line_records(reader, paths)
    )
    joined_df = skew_safe_join(
        raw_df,
        layouts_df,
        ["file_path"],
        fits=fits_broadcast(layouts_df, _LAYOUT_SIZE_FACTOR),
    )
    records_df = parse_records(joined_df, fmt)
    diagnostic_cols = {
        name: when(isnotnull("defect"), col(name)) for name in ("raw_line", "layout")
    }
    return records_df.withColumns(diagnostic_cols).drop("time_format")


def parse_records(
    records_df: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Parse ``(file_name, raw_line, layout)`` rows, adding the line columns, ``defect`` and ``time_format``."""
    return _parse_field_types(_extract_fields(records_df), fmt.time_patterns)


def has_incomplete_header() -> Column:
    """Return a condition that is true when ``layout`` is missing any line column."""
    return coalesce(array_min("layout.positions"), lit(-1)) < 0


def extract_customer_id() -> Column:
    """Extract the numeric customer ID from ``raw_line`` using its ``layout``, even if other fields are malformed."""
    position = col("layout.positions")[list(HEADER_NAMES).index("customer_id")]
    return csv_fields.parse_number(
        csv_fields.unquote(get(csv_fields.split_fields(col("raw_line")), position))
    )


def _strip_line_ending(line: Column) -> Column:
    """Strip trailing carriage returns. Lines are split on LF only, so a CR inside a field is preserved."""
    return rtrim(line, lit("\r"))


def _read_single_line_records(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Read each line after the header as raw text."""
    # Name the single column after the default header, because Spark logs a warning for each file whose header differs.
    default_header = ",".join(HEADER_NAMES.values())
    lines_df = (
        reader.options(**_WHOLE_LINE_CSV_OPTIONS)
        .schema(f"`{default_header}` string")
        .csv(paths)
    )
    return lines_df.select(
        _strip_line_ending(col(default_header)).alias("raw_line"), "_metadata.file_path"
    )


def _read_multi_line_records(
    reader: DataFrameReader, paths: list[str], layouts_df: DataFrame
) -> DataFrame:
    """Read records with Spark's multi-line parser and serialize each one back to CSV text."""
    # Read one extra field to detect records with too many fields.
    fields = [
        f"field_{index}"
        for index in range((layouts_df.agg(F.max("layout.width")).first()[0] or 0) + 1)
    ]
    records_df = (
        reader.options(multiLine=True, escape='"')
        .schema(columns(**dict.fromkeys(fields, STRING)))
        .csv(paths)
    )
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    raw_line = rtrim(to_csv(struct(*fields), csv_options), lit(","))
    return records_df.select(raw_line.alias("raw_line"), "_metadata.file_path").filter(
        col("raw_line").rlike(_NON_BLANK_PATTERN)
    )


def read_layouts(
    spark: SparkSession, paths: str | Sequence[str], base_dir: str | None = None
) -> DataFrame:
    """Return each file's name and ``layout``: its column count and the header positions of the line columns.

    File names are relative to ``base_dir``, which defaults to the common prefix of ``paths``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    base_dir = (
        base_dir
        or "/".join(
            os.path.commonprefix(
                [files.qualify_path(spark, path).split("/") for path in paths]
            )
        )
        + "/"
    )
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    line = col("value")
    decoded = _strip_line_ending(decode(line.cast("binary"), ENCODING))
    # Null out lines that cannot be a header, so partial aggregation emits about two rows per file.
    header_candidate = when(line.contains(HEADER_NAMES["invoice_ts"]), decoded)
    headers_df = (
        lines_df.filter(
            (col("_metadata.file_block_start") == 0) & line.rlike(_NON_BLANK_PATTERN)
        )
        .select(
            "_metadata.file_path",
            header_candidate.alias("header"),
            monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path", "header")
        .agg(F.min("place").alias("place"))
        .groupBy("file_path")
        .agg(
            transform(
                csv_fields.split_fields(min_by("header", "place")), csv_fields.unquote
            ).alias("names")
        )
    )
    positions = [
        array_position("names", name).cast("int") - 1 for name in HEADER_NAMES.values()
    ]
    layout = struct(
        array_size("names").alias("width"), array(*positions).alias("positions")
    )
    name = _extract_export_name(col("file_path"), files.depth(spark, base_dir))
    return materialize(
        headers_df.select("file_path", name.alias("file_name"), layout.alias("layout"))
    )


def _extract_export_name(file_url: Column, base_depth: int) -> Column:
    """Return a file's relative path, or the original export name for a part written by :func:`restore_exports`."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    part_pattern = r"/export=([^/]*)/part=\d+/[^/]*\z"
    restored_name = percent_decode(
        percent_decode(regexp_extract(file_url, part_pattern, 1))
    )
    relative_path = regexp_replace(
        file_url, rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{base_depth}}}", ""
    )
    return when(file_url.rlike(part_pattern), restored_name).otherwise(
        percent_decode(relative_path)
    )


def _extract_fields(records_df: DataFrame) -> DataFrame:
    """Split each record and extract the eight line columns as strings, using its file's layout."""
    line, fields = col("raw_line"), col("fields")
    defect = (
        when(has_incomplete_header(), "incomplete header")
        .when(csv_fields.has_unclosed_quote(line, fields), "unclosed quote")
        .when(array_size(fields) > col("layout.width"), "too many fields")
    )
    line_cols = [
        get(fields, col("layout.positions")[index]).alias(name)
        for index, name in enumerate(HEADER_NAMES)
    ]
    return (
        records_df.withColumn("fields", csv_fields.split_fields(line))
        .select("file_name", *line_cols, defect.alias("defect"), line, "layout")
        .withColumns({name: csv_fields.unquote(col(name)) for name in HEADER_NAMES})
    )


def _parse_field_types(
    records_df: DataFrame, time_patterns: Sequence[str]
) -> DataFrame:
    """Parse numeric and timestamp fields, and null out the line columns of malformed records."""
    timestamps = {
        pattern: csv_fields.parse_time(col("invoice_ts"), pattern)
        for pattern in time_patterns
    }
    matched_pattern = coalesce(
        *[
            when(isnotnull(timestamp), pattern)
            for pattern, timestamp in timestamps.items()
        ]
    )
    parsed_cols = {
        "quantity": csv_fields.parse_integer(col("quantity")),
        "invoice_ts": coalesce(*timestamps.values()),
        "price": csv_fields.parse_number(col("price")),
        "customer_id": csv_fields.parse_number(col("customer_id")),
    }
    parse_errors = [
        when(
            isnotnull(name) & isnull(f"parsed_{name}"),
            f"unreadable {HEADER_NAMES[name]}",
        )
        for name in parsed_cols
    ]
    is_valid = isnull("defect")
    line_cols = [
        when(is_valid, col(f"parsed_{name}" if name in parsed_cols else name)).alias(
            name
        )
        for name in LINE_COLUMNS
    ]
    return (
        records_df.withColumns(
            {name: csv_fields.null_if_missing(col(name)) for name in LINE_COLUMNS}
        )
        .withColumns({f"parsed_{name}": value for name, value in parsed_cols.items()})
        .withColumn("defect", coalesce("defect", *parse_errors))
        .select(
            "file_name",
            *line_cols,
            "defect",
            "raw_line",
            "layout",
            when(is_valid, matched_pattern).alias("time_format"),
        )
    )


def restore_exports(
    export_lines_df: DataFrame, output_dir: str, lines_per_part: int | None = None
) -> None:
    """Write archived ``(file_name, line_no, raw_line)`` rows to a new directory as Latin-1 files.

    Lines uploaded more than once are deduplicated. Each export is split into parts that repeat its
    header, under ``export=<file_name>/part=<n>``, so large exports are written in parallel.
    """
    if lines_per_part is None:
        lines_per_task = export_lines_df.count() // (
            2 * export_lines_df.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_part = min(
            max(lines_per_task, MIN_LINES_PER_PART), MAX_LINES_PER_PART
        )
    line_no = col("line_no")
    records_df = export_lines_df.filter(line_no > 1).withColumn(
        "part", floor((line_no - 2) / lines_per_part)
    )
    headers_df = export_lines_df.filter(
        (line_no == 1) & col("raw_line").rlike(_NON_BLANK_PATTERN)
    ).distinct()
    # Add a placeholder for a missing header; otherwise the first record would be read as the header.
    part_headers_df = (
        records_df.select("file_name", "part")
        .distinct()
        .join(headers_df, "file_name", "left")
        .fillna({"line_no": 1, "raw_line": ","})
    )
    (
        records_df.unionByName(part_headers_df)
        .distinct()
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select(
            col("file_name").alias("export"),
            "part",
            encode("raw_line", ENCODING).cast("string"),
        )
        .write.partitionBy("export", "part")
        .text(output_dir)
    )
