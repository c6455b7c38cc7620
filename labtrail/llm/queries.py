"""Predefined queries that apply each corpus operator to a whole table.

Each takes a session and a folder containing ``documents``, ``benchmark`` or ``embeddings`` as
``<name>.parquet``. Large operator outputs are summarized as counts and digests.
Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from labtrail.llm import bpe, language_id, pii
from labtrail.llm.arrays import flatten_lists
from labtrail.llm.chunks import read_tokenizer
from labtrail.llm.decontamination import find_contamination
from labtrail.llm.jaccard_join import similarity_classes
from labtrail.llm.sentence_dedup import remove_repeated_sentences
from labtrail.llm.suffix_dedup import remove_repeated_bytes
from labtrail.llm.token_files import read_tokens, write_tokens
from labtrail.llm.top_k import quantize, top_k
from labtrail.workspace import allocate_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return similarity_classes(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, read_tokenizer(BYTE_TOKENIZER)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    held_out = "crc32(string(doc_id)) % 3 = 1 AS held_out"
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", held_out, "text", "lang"
    )
    return language_id.identify(
        docs, language_id.train(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in earlier documents."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate three-sentence spans from each document, and report how much was removed."""
    return remove_repeated_sentences(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by quantized inner product."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the PII in each document: counts by kind, a digest of the rule-based spans, and all spans."""
    serialize_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_template = "bigint(size(filter(spans, s -> s.kind = '{0}'))) AS n_{0}"
    rule_spans = f"filter(spans, s -> s.kind != '{pii.LEARNED}')"
    return pii.spans_by_document(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(count_template.format(kind) for kind in pii.PII_KINDS if kind != pii.LEARNED),
        f"sha2({serialize_template.format(rule_spans)}, 256) AS base_sha256",
        f"{serialize_template.format('spans')} AS spans",
        count_template.format(pii.LEARNED),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset, length and checksum."""
    tokens_path = allocate_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, folder, "documents"),
        tokens_path,
        read_tokenizer(WORD_TOKENIZER),
        end_id=1,
    )
    return read_tokens(spark, tokens_path).mapInArrow(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = flatten_lists(batch["token_ids"])
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
