"""Synthetic documents and shared test helpers for the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from labtrail.definitions import get_definition_sql

SYLLABLES = "ka lo mi ren tu sa vé or ni ßa".split()

#: Column names that the operators use internally. Every test table includes them to expose name collisions.
CONFLICTING_COLUMN_NAMES = "block start end words window score lang_pred text_hash node path kind cuts tail row place shard".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).rstrip(" ,.\n")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: dict[str, pa.DataType]
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, {"doc_id": pa.int64(), "text": pa.string()})


def load_sample_documents(data_dir: Path) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]


def text_hash(text: str | None) -> int:
    """Compute the same hash as Spark's ``xxhash64``, which uses seed 42."""
    return (
        42
        if text is None
        else int.from_bytes(xxh64_digest(text.encode(), 42), signed=True)
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def run_reference_query(data_dir: Path, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(str(data_dir / f"{view}.parquet")).create_view(view)
        return connection.sql(get_definition_sql(name)).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "EvalPython|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
