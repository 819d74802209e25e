"""Read, parse and write CSV files with a header row.

Column order may vary between third-party files, which Spark's CSV reader does not support.
These files are read as text instead, and each line is parsed against its own file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from ledgerlake.functions.money import zero_if_null
from ledgerlake.schemas import RecordSchema
from ledgerlake.sources.records import convert_fields, evaluate_once
from ledgerlake.toolkit import files
from ledgerlake.toolkit.joins import broadcast_if_small
from ledgerlake.toolkit.scratch import truncate_lineage, pin_partitioning

NO_HEADER = "no_header"
BAD_QUOTING = "bad_quoting"
FIELD_COUNT = "field_count"

# Matches a field and its trailing comma: either quoted, with inner quotes doubled, or not starting with a quote.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_name, line_no, line_text) for every line under `path`. Large files are read in parallel.

    Raises FileNotFoundError if there are no files, unless a `_SUCCESS` marker indicates an empty export.
    """
    text_df = (
        spark.read.text(path, recursiveFileLookup=True)
        if files.exists(spark, path)
        else None
    )
    if text_df is None or not (
        text_df.inputFiles() or files.exists(spark, f"{path}/_SUCCESS")
    ):
        raise FileNotFoundError(f"There are no CSV files at {path}")

    block_key = ["file_name", "block_start"]
    # File splits depend on the executors available at the time, so pin the partitioning to keep them stable.
    lines = pin_partitioning(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("line_id"),
            col("value").alias("line_text"),
        )
    )
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = truncate_lineage(
        lines.groupBy(*block_key)
        .agg(F.min("line_id").alias("first_id"), count("*").alias("lines"))
        .select(
            *block_key,
            (
                zero_if_null(F.sum("lines").over(preceding_blocks))
                + 1
                - col("first_id")
            ).alias("shift"),
        )
    )
    lines_with_offsets = lines.join(broadcast_if_small(block_offsets), block_key)
    return lines_with_offsets.select(
        "file_name", (col("line_id") + col("shift")).alias("line_no"), "line_text"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    is_full_match = array_join(raw_fields, ",") == line
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match, transform(raw_fields, unquote)
    )


def parse_file_headers(lines: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Return each file's header field count and the first position of each data column (null if missing)."""
    header_names = col("names")
    positions = (
        nullif(array_position(header_names, name).cast("int"), lit(0)).alias(name)
        for name in record_schema.columns
    )
    return truncate_lineage(
        lines.where(col("line_no") == 1)
        .select("file_name", split_fields(col("line_text")).alias("names"))
        .select(
            "file_name",
            array_size(header_names).alias("width"),
            struct(*positions).alias("positions"),
        )
    )


def get_column_positions(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each data column's position (or null) per file, including files without a header."""
    all_files = lines.select("file_name").distinct()
    return all_files.join(headers, "file_name", "left").select(
        "file_name", "positions.*"
    )


def parse_records(
    lines: DataFrame, record_schema: RecordSchema, headers: DataFrame | None = None
) -> DataFrame:
    """Parse every non-empty line after the header. Missing columns and empty fields are null; values are not trimmed.

    Pass an existing `parse_file_headers` result as `headers` to avoid an extra scan.
    """
    headers = parse_file_headers(lines, record_schema) if headers is None else headers
    fields = col("fields")
    header_width = col("width")
    reason = (
        when(header_width.isNull(), NO_HEADER)
        .when(fields.isNull(), BAD_QUOTING)
        .when(array_size(fields) != header_width, FIELD_COUNT)
    )
    raw_values = (
        nullif(try_element_at(fields, col("positions")[name]), lit("")).alias(name)
        for name in record_schema.columns
    )
    split_df = (
        lines.where((col("line_no") != 1) & (col("line_text") != ""))
        .join(broadcast_if_small(headers), "file_name", "left")
        .withColumn("fields", split_fields(col("line_text")))
    )
    extracted_df = evaluate_once(
        split_df, reason=reason, texts=when(reason.isNull(), struct(*raw_values))
    )
    return convert_fields(
        extracted_df.drop("fields", "width", "positions"), record_schema
    )


def audit_csv_files(lines: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Report the missing header columns and the number of rejected records for each file."""
    rejected_line_no = when(col("reason").isNotNull(), col("line_no"))
    headers = parse_file_headers(lines, record_schema)
    counts = (
        parse_records(lines, record_schema, headers)
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count(rejected_line_no).alias("rejected"),
            F.min(rejected_line_no).alias("first_rejected_line"),
        )
    )
    missing_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in record_schema.columns)
    )
    return (
        get_column_positions(lines, headers)
        .select(
            lit(record_schema.dataset).alias("dataset"),
            "file_name",
            missing_columns.alias("missing_columns"),
        )
        .join(counts, "file_name", "left")
        .select(
            "dataset",
            "file_name",
            "missing_columns",
            "records",
            "rejected",
            "first_rejected_line",
        )
        .fillna(0, ["records", "rejected"])
    )


def write_csv(
    df: DataFrame,
    path: str,
    folder_per: Sequence[str] = (),
    mode: str = "error",
    file_rows: int = 1_000_000,
) -> None:
    """Write rows as CSV with a header, preserving surrounding whitespace. By default, fail if `path` exists.

    Fields may span lines, so the files are not splittable. Each file is limited to `file_rows` rows.
    """
    # Casting to string omits the fractional seconds when they are zero.
    writer = df.withColumn("date", col("date").cast("string")).write.partitionBy(
        *folder_per
    )
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=file_rows).csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, failing if a header or value does not match the schema."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )
