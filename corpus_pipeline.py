"""Turn raw documents into training token ids: filter by language, deduplicate, decontaminate, redact, tokenize.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm import bpe, language_id, pii
from labtrail.llm.chunks import read_tokenizer
from labtrail.llm.decontamination import drop_contaminated
from labtrail.llm.jaccard_join import deduplicate_by_class
from labtrail.llm.queries import BYTE_TOKENIZER, read_table
from labtrail.workspace import MaterializedStage


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    Individual rows may lack a label or id. If no row is labeled, nothing can be classified and all rows are dropped.
    """
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates. Rows without text or an id are kept."""
    return deduplicate_by_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text. Rows without text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether they decode to the original text. Null counts as empty."""
    hashed_docs = docs.selectExpr(
        "doc_id", "lang", "source", "text", "xxhash64(nvl(text, '')) AS text_hash"
    )
    return bpe.round_trip(hashed_docs, read_tokenizer(BYTE_TOKENIZER)).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "xxhash64(text) = text_hash AS round_trips",
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = None
    for name, stage in STAGES:
        previous = materialized
        materialized = MaterializedStage(stage(spark, docs, sf_dir), name)
        docs = materialized.rows
        if previous:
            previous.discard()
    return docs
