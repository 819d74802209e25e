"""Convert raw string fields to typed columns, using the same rules for files and messages.

Parsed records have the schema's data columns plus `reason` (null unless the record is rejected),
`field_name` (the first field that failed conversion) and `texts` (the raw field values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from ledgerlake.functions.conversion import cast_to_field_type, is_value_present
from ledgerlake.schemas import RecordSchema

BAD_FIELD = "bad_field"


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once and reused by downstream filters and projections.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which would
    reparse a record for every field. Producing the columns with a generator blocks that predicate pushdown.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(computed))
    )


def convert_fields(records: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Cast the fields of the `texts` struct to typed data columns, preserving any existing rejection `reason`."""
    raw_values = col("texts")
    typed_df = records.withColumns(
        {
            field.name: cast_to_field_type(raw_values[field.name], field)
            for field in record_schema.fields
        }
    )
    failed_fields = (
        when(is_value_present(raw_values[f.name], f) & col(f.name).isNull(), f.name)
        for f in record_schema.fields
    )
    converted_df = evaluate_once(
        typed_df,
        **{name: col(name) for name in record_schema.columns},
        field_name=coalesce(*failed_fields),
    )
    return converted_df.withColumn(
        "reason", coalesce("reason", when(col("field_name").isNotNull(), BAD_FIELD))
    )


def conform_to_schema(rows: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Cast loosely typed data columns, such as doubles, using the same rules as for file input."""
    raw_values = struct(
        *(col(name).cast("string").alias(name) for name in record_schema.columns)
    )
    return convert_fields(
        rows.withColumns({"texts": raw_values, "reason": lit(None).cast("string")}),
        record_schema,
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    return records.where(col("reason").isNull())


def filter_rejected(records: DataFrame) -> DataFrame:
    return records.where(col("reason").isNotNull())
