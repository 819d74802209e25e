"""Running NumPy code over texts inside tasks, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 2**20

# What a row counts for besides its text, which bounds the rows in a chunk of empty texts.
_ROW_BYTES = 256


def text_as_bytes() -> Column:
    """The `text` column as tasks take it: UTF-8 bytes, and empty for null."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Whole texts in order, about a megabyte at a time."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _CHUNK_BYTES, prepend=-1)
    )
    for first, end in pairwise([*firsts, len(texts)]):
        yield texts[first:end].to_pylist()


def apply_text_udf(
    compute: Callable[[list[bytes]], Sequence[Sequence]], schema: str
) -> Column:
    """A struct column from `compute`, which maps a chunk of texts to one sequence of values per field of `schema`."""
    record = DataType.fromDDL(schema)
    fields = list(to_arrow_type(record))

    def as_records(columns: Sequence[Sequence]) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def records(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                as_records([[]] * len(fields)),
                *map(as_records, map(compute, chunk_texts(texts))),
            ]
        )

    return arrow_udf(records, record)(text_as_bytes())


def decode_lowercase(text: bytes) -> str:
    """The text in lower case, with a replacement character for bytes that are not UTF-8."""
    return text.decode(errors="replace").lower()
