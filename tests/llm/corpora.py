"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlake.llm import queries

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = (
    *(
        "key",
        "words",
        "count",
        "score",
        "record",
        "rate",
        "copies",
        "found",
        "unwanted",
        "repeated",
        "identified",
    ),
    *(
        "lowered",
        "Sequence",
        "label",
        "weight",
        "node",
        "group",
        "pieces",
        "kind",
        "joined_key",
        "a.b",
        "with space",
    ),
)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence | None = None,
    **columns,
) -> DataFrame:
    texts = list(texts)
    data = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(data))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def preserves_clashing_columns(rows: Iterable, but: Sequence[str] = ()) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in but
    )


def generate_words(
    count: int, seed: int, syllables: str = "ka lo mi ne su ta ri po ve da gu fe"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def compute_roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        np.mean((1 + np.sign(scores[labels == 1, None] - scores[labels == 0])) / 2)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))


def run_reference_sql(
    query_name: str, data_dir: str, tables: Sequence[str]
) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return sorted(
            connection.execute(
                (queries.SQL_FOLDER / f"{query_name}.sql").read_text()
            ).fetchall()
        )
