"""Store token ids as Parquet lists, in a layout optimized for reading selected documents.

::

    corpus/
        tokens/part-00000-....parquet    doc_id, shard, offset, n_tokens, token_ids; sorted by doc_id
        shards/                          shard, n_docs, n_tokens, start; written last

Files are range-partitioned by ``doc_id``. Row groups have a fixed size and pages hold few documents.
Parquet's statistics and page indexes cover both, so a filter on ``doc_id`` decodes only a few pages.
Counts and offsets are separate columns and can be read without loading any tokens.
"""

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labtrail.llm.arrays import split_batches, build_list_array
from labtrail.llm.chunks import BYTE_ALPHABET, ChunkEncoder, supports_chunking
from labtrail.llm.documents import select_keyed_text
from labtrail.llm.sharing import cache_per_worker

_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, n_docs long, n_tokens long, start long"
# Latin and Cyrillic letters that are unchanged by Unicode normalization and remain one character when lowercased.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſА-я]+")


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings. ``encoding`` is ``dictionary`` or, for very large vocabularies, ``delta``."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_docs: int = 64

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding}")
        return {
            "compression": "zstd",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_docs,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_docs,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            # With dictionary encoding disabled, the Parquet v2 writer delta-encodes integers.
            "parquet.writer.version": "v1" if self.encoding == "dictionary" else "v2",
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_config: dict,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode every text with the tokenizers library, append ``end_id``, and write the token ids to a new directory.

    Texts are not truncated; a null or empty text yields only ``end_id``. Every row is written: duplicate
    document ids are ordered by text hash, and null ids sort last. Empty input gives an empty corpus.
    At most one token file is written per shuffle partition.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_chunk_encoder(tokenizer_config)
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches, "text"):
            token_ids, offsets = get_encoder().encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": build_list_array(token_ids, offsets),
                }
            )
            tokens_written += len(token_ids)

    # The tiebreaker columns limit skew by letting a very frequent null or duplicate id span shards.
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    partitioned = (
        select_keyed_text(docs)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
    )
    encoded = (
        partitioned.sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
    )
    encoded.write.options(**layout.options()).parquet(f"{path}/tokens")

    aggregates = (F.expr("count(*) AS n_docs"), F.expr("sum(n_tokens) AS n_tokens"))
    shards = (
        docs.sparkSession.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(*aggregates)
    )
    shards.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``token_ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning. A partially written corpus cannot be read.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "start")
    )
    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    return tokens.join(shards, "shard").selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "token_ids"
    )


def _build_chunk_encoder(tokenizer_config: dict) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_chunking = supports_chunking(tokenizer_config)
    tokenize_word = tokenizer.model.tokenize
    skip_normalization = tokenizer_config["normalizer"] is None

    def encode_chunks(chunks: list[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            text = chunk.decode(errors="replace")
            # Fast path: pass plain words directly to the model, since preprocessing takes 75% of the tokenizer's time.
            if use_chunking and _PLAIN_WORD.fullmatch(text):
                word = chunk if skip_normalization else text.lstrip().lower().encode()
                token_ids = [
                    token.id
                    for token in tokenize_word(
                        word.decode("latin-1").translate(BYTE_ALPHABET)
                    )
                ]
            else:
                token_ids = tokenizer.encode(text, add_special_tokens=False).ids
            yield array("i", token_ids).tobytes()

    return ChunkEncoder(encode_chunks, use_chunking)
