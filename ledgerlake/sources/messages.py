"""Encode and decode bars and trades as JSON messages, with one flat object per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from ledgerlake.functions.conversion import to_json_number
from ledgerlake.schemas import RecordSchema
from ledgerlake.sources.records import convert_fields, evaluate_once

EMPTY, NOT_OBJECT = "empty", "not_object"

# Matches a field whose value is an unquoted number or NaN. A quote after a word character always ends a string.
_NUMERIC_FIELD_PATTERN = r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN)(?=\s*+[,}])'
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN_PATTERN = rf'{_JSON_STRING_PATTERN}|[\[\]{{}}]|[^"\[\]{{}}]++'
_END_SENTINEL = "end_of_payload"


def payload_schema(record_schema: RecordSchema) -> StructType:
    """Return the schema of a well-formed JSON payload: the date is a string and amounts are unrounded numbers."""
    json_types = {
        "date": StringType(),
        **dict.fromkeys(record_schema.money_columns, DoubleType()),
    }
    return StructType(
        [
            StructField(field.name, json_types.get(field.name, field.type))
            for field in record_schema.fields
        ]
    )


def encode_messages(records: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Serialize each accepted record to a JSON `payload`, including null fields and leaving amounts unrounded.

    Amounts keep their original digits, so they round the same way in batch and streaming ingestion.
    """
    values = {name: col(name) for name in record_schema.columns}
    values["date"] = col("date").cast("string")
    for name in record_schema.money_columns:
        values[name] = when(col(name).isNotNull(), to_json_number(col("texts")[name]))
    message = to_json(
        struct(*(value.alias(name) for name, value in values.items())),
        {"ignoreNullFields": "false"},
    )
    quoted_amount_pattern = (
        rf'(,"(?:{"|".join(record_schema.money_columns)})":)"([^"]*)"'
    )
    return records.select(
        regexp_replace(message, quoted_amount_pattern, "$1$2").alias("payload")
    )


def decode_messages(messages: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Parse each message's `payload`. Missing fields are null and extra fields are ignored. Supports streaming input.

    Spark's JSON parser reads numbers as doubles and stops after the first value. Numbers are therefore
    quoted first to preserve precision, and the payload is wrapped in an array whose second element must be a
    sentinel, to detect trailing content. In the rare case that a data field holds an array or object, a copy of
    the payload with that field quoted is appended as a third element to preserve the field's original text.
    """
    payload = col("payload")
    parsed = col("parsed")
    payload_hash = xxhash64(payload).cast("string")
    is_nested = payload.rlike(
        rf'(?:"(?:{"|".join(record_schema.columns)})|\\u00\w++)"\s*+:\s*+[\[{{]'
    )
    stringified_payload = when(is_nested, _quote_numbers(_quote_nested_values(payload)))
    sentinel = concat(lit(f'{{"{_END_SENTINEL}":"'), payload_hash, lit('"}'))
    json_array = concat(
        lit("["),
        concat_ws(",", _quote_numbers(payload), sentinel, stringified_payload),
        lit("]"),
    )
    array_schema = ArrayType(
        StructType(
            [
                StructField(name, StringType())
                for name in [*record_schema.columns, _END_SENTINEL]
            ]
        )
    )

    is_object = (
        get(parsed, 0).isNotNull()
        & get(parsed, 1)[_END_SENTINEL].eqNullSafe(payload_hash)
        & ~_has_infinity(payload)
    )
    reason = when(payload.isNull() | (payload == ""), EMPTY).when(
        ~is_object, NOT_OBJECT
    )
    parsed_df = messages.withColumn(
        "parsed", from_json(json_array, array_schema, {"allowSingleQuotes": "false"})
    )
    raw_values = when(is_object, coalesce(get(parsed, 2), get(parsed, 0)))
    extracted_df = evaluate_once(parsed_df, reason=reason, texts=raw_values)
    return convert_fields(extracted_df.drop("parsed"), record_schema)


def _quote_numbers(payload: Column) -> Column:
    return regexp_replace(payload, _NUMERIC_FIELD_PATTERN, '$1"$2"')


def _quote_nested_values(payload: Column) -> Column:
    """Replace each array or object nested in a well-formed JSON object with a string of its source text."""

    def make_state(depth: Column, text: Column) -> Column:
        return struct(depth.alias("depth"), text.alias("text"))

    def append_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        escaped_token = regexp_replace(to_json(array(token)), r'^\["|"\]\z', "")
        output_token = (
            when((acc["depth"] > 1) & (depth > 1), escaped_token)
            .when(depth > 1, concat(lit('"'), token))
            .when(acc["depth"] > 1, concat(token, lit('"')))
            .otherwise(token)
        )
        return make_state(depth, concat(acc["text"], output_token))

    tokens = regexp_extract_all(payload, lit(_JSON_TOKEN_PATTERN), 0)
    return aggregate(tokens, make_state(lit(0), lit("")), append_token)["text"]


def _has_infinity(payload: Column) -> Column:
    """Check whether the payload contains an unquoted Infinity or INF, which the parser accepts along with NaN."""
    has_infinity_text = payload.contains("Infinity") | payload.contains("INF")
    return has_infinity_text & regexp_replace(
        payload, _JSON_STRING_PATTERN, ""
    ).contains("I")
