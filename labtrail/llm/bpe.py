"""Byte-level byte-pair encoding (BPE) and decoding, in a single pass over the documents without a shuffle."""

import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from tokenizers.pre_tokenizers import ByteLevel

from labtrail.llm.arrays import (
    BATCH_BYTES,
    as_list,
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    split_batches,
    build_list_array,
    slices,
)
from labtrail.llm.chunks import (
    BYTE_ALPHABET,
    BYTE_LEVEL_STEPS,
    ChunkEncoder,
    supports_chunking,
    is_literal,
)
from labtrail.llm.sharing import cache_per_worker

#: Maps a pair of adjacent token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

_BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
_IDS = StructField("token_ids", ArrayType(IntegerType()))
_TEXT = StructField("text", StringType())
_DELETED = -1


def encode(docs: DataFrame, tokenizer: dict) -> DataFrame:
    """Replace ``text`` with ``token_ids``, matching the tokenizers library with ``add_special_tokens=False``.

    Each row is encoded independently, without truncation. Other columns are kept, but an existing ``token_ids``
    is overwritten. Null or empty text gives an empty list. Special tokens in the text map to their ids.
    """
    docs = docs.drop("token_ids")
    return docs.mapInArrow(
        _make_encode_fn(docs.sparkSession, tokenizer), _build_output_schema(docs, _IDS)
    )


def decode(encoded: DataFrame, tokenizer: dict) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Null lists are treated as empty, and null or unknown ids are skipped. Invalid UTF-8 becomes U+FFFD.
    """
    return encoded.drop("text").mapInArrow(
        _make_decode_fn(encoded.sparkSession, tokenizer),
        _build_output_schema(encoded, _TEXT),
    )


def round_trip(docs: DataFrame, tokenizer: dict) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker instead of two."""
    docs = docs.drop("token_ids")
    encode_fn = _make_encode_fn(docs.sparkSession, tokenizer)
    decode_fn = _make_decode_fn(docs.sparkSession, tokenizer)
    return docs.mapInArrow(
        lambda batches: decode_fn(encode_fn(batches)),
        _build_output_schema(docs, _IDS, _TEXT),
    )


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges in O(n log n) time, lowest rank first, breaking ties by leftmost position.

    Symbols form a doubly linked list, and a heap holds the candidate merges.
    A heap entry is stale, and skipped, if the pair at its position has changed since it was pushed.
    """
    symbols = [_DELETED, *symbols, _DELETED]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    get_merge = merges.get
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    while heap:
        merge, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_merge((symbols[pos], symbols[second_pos])) is not merge:
            continue
        symbols[pos], symbols[second_pos] = merge[1], _DELETED
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if candidate := get_merge((symbols[left], merge[1])):
            heappush(heap, (candidate, left))
        if candidate := get_merge((merge[1], symbols[right])):
            heappush(heap, (candidate, pos))
    return [symbol for symbol in symbols if symbol != _DELETED]


def _build_output_schema(df: DataFrame, *extra_fields: StructField) -> StructType:
    return StructType([*df.drop("text").schema, *extra_fields])


def _make_encode_fn(spark: SparkSession, tokenizer: dict) -> _BatchTransform:
    _validate_tokenizer(tokenizer)
    get_encoder = cache_per_worker(
        spark, lambda: ChunkEncoder(_Encoder(tokenizer), supports_chunking(tokenizer))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids = build_list_array(*get_encoder().encode(batch["text"]))
            yield batch.append_column("token_ids", ids).drop_columns("text")

    return encode_batches


def _make_decode_fn(spark: SparkSession, tokenizer: dict) -> _BatchTransform:
    _validate_tokenizer(tokenizer)
    get_vocabulary = cache_per_worker(spark, lambda: _build_token_bytes(tokenizer))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown_id = len(get_vocabulary()) - 1
        for batch in batches:
            for row_slice in slices(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
                BATCH_BYTES // 4,
            ):
                ids, offsets = flatten_lists(batch[row_slice]["token_ids"])
                lookup_ids = np.where(
                    (ids >= 0) & (ids < unknown_id), ids, unknown_id
                ).astype(np.int32)
                data, token_offsets = flatten_bytes(get_vocabulary().take(lookup_ids))
                texts = [
                    text.decode(errors="replace")
                    for text in as_list(
                        build_binary_array(data, token_offsets[offsets])
                    )
                ]
                yield batch[row_slice].append_column(
                    "text", pa.array(texts, pa.string())
                )

    return decode_batches


class _Encoder:
    """Splits chunks on special tokens, pre-tokenizes the rest into words, and applies BPE merges to each word."""

    def __init__(self, tokenizer: dict):
        self._ids = ids = tokenizer["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        )
        self._merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's pre-tokenizer, because what counts as a letter depends on the Unicode version.
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, chunks: list[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            ids = array("i")
            for segment in self._at_special.split(chunk.decode(errors="replace")):
                if segment in self._special:
                    ids.append(self._special[segment])
                    continue
                for word, _ in self._words(segment):
                    ids.fromlist(
                        merge_symbols([self._ids[char] for char in word], self._merges)
                    )
            yield ids.tobytes()


def _build_token_bytes(tokenizer: dict) -> pa.Array:
    """Build a lookup array from token id to bytes, with a trailing empty entry for unknown ids."""
    char_to_byte = {ord(char): value for value, char in enumerate(BYTE_ALPHABET)}
    bytes_by_id = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in tokenizer["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or (tokenizer["normalizer"], tokenizer["pre_tokenizer"]) != BYTE_LEVEL_STEPS
        or not all(map(is_literal, tokenizer["added_tokens"]))
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
