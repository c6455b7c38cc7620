"""Exact substring deduplication: remove long byte sequences that occur in an earlier document.

The corpus is too large to index in one task, so it is first sharded to co-locate equal substrings.
The *anchor* (minimizer) of a window of ``min_bytes`` is the smallest hash among its shorter
substrings, and the anchor's *owner* is the first document that contains it. Equal windows have the
same owner, and adjacent windows usually do, so text is shuffled to its owner's shard in long
segments. Text whose anchors occur in no other document is not sent to any shard.

Each shard builds a run-length index of its owners' text, streams all later text against it to
compute matching statistics, and marks the long matches. Every removal is an exact match; hashes are
used only for routing.

A window that is missing from its owner may still be shared by two later documents. These few
windows are reprocessed, with the hash of the whole window as the anchor, until all are resolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_batches,
    mix64,
    ranges,
    find_run_offsets,
    slices,
    find_true_runs,
)
from labtrail.llm.documents import DOCUMENT_KEY, select_keyed_text
from labtrail.llm.repeats import BLOCK_BYTES, DocumentBlocks, RepeatedKeys
from labtrail.llm.run_length_index import RunLengthIndex
from labtrail.operators.joins import lookup
from labtrail.session import get_shuffle_partitions
from labtrail.workspace import MaterializedStage

_SEGMENT_SCHEMA = "doc_id long, text_hash long, start long, text binary"
_CHUNKS_PER_BLOCK = 32
_HASH_BATCH_SIZE = 1 << 15
_OCCURRENCES_PER_SHARD = 128
#: Key bits added to the bit length of the corpus size, so that only about one anchor in 4,000 collides.
_SPARE_KEY_BITS = 8


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from the UTF-8 text every substring of ``min_bytes`` that occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``
    and exclusive ``end``) and the ``kept`` bytes. A removal may split a multi-byte character. The
    result is exact. Substrings are matched against the original input and never span documents.

    Null text is treated as empty. A row with a null id keeps its text and affects no other row. Rows
    with the same id are not deduplicated against each other. Long texts are split into overlapping
    chunks and searched in parallel. Empty input gives an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_keyed_text(docs).withColumn("text", F.expr("binary(nvl(text, ''))"))
    unresolved = _split_into_chunks(
        texts, min_bytes, max(block_bytes // _CHUNKS_PER_BLOCK, min_bytes)
    )
    passes = []
    while not passes or passes[-1].measures["open"]:
        blocks = DocumentBlocks(unresolved, block_bytes)
        router = _ShardRouter(
            window=min_bytes,
            anchor=min_bytes if passes else max(8, min_bytes * 4 // 7),
            seed=len(passes),
            key_bits=min(63, blocks.n_bytes.bit_length() + _SPARE_KEY_BITS),
            widest=min(blocks.count, get_shuffle_partitions(docs.sparkSession)),
        )
        passes.append(
            MaterializedStage(
                _run_search_pass(blocks, router),
                "matches",
                F.expr("count(text) AS open"),
            )
        )
        unresolved = passes[-1].rows.filter("text IS NOT NULL").drop("end")
    matches = reduce(
        DataFrame.unionByName,
        (stage.rows.filter("end IS NOT NULL") for stage in passes),
    )
    return _cut(texts, matches)


def _split_into_chunks(texts: DataFrame, window: int, stride: int) -> DataFrame:
    """Split the texts into overlapping chunks so that each window lies in exactly one chunk."""
    return (
        texts.filter(f"doc_id IS NOT NULL AND length(text) >= {window}")
        .selectExpr(
            "*", f"explode(sequence(0L, length(text) - {window}, {stride})) AS start"
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "start",
            f"substring(text, start + 1, {stride + window - 1}) AS text",
        )
    )


@dataclass(frozen=True)
class _ShardRouter:
    """Splits text into segments of consecutive windows with the same owner.

    To limit skew, the text of a frequent anchor is salted across ``spread`` shards (at most
    ``widest``), and the owner's segment is replicated to each of them.
    """

    window: int
    anchor: int
    seed: int
    key_bits: int
    widest: int

    def keys_of(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, rows, _, _ = self._anchor_runs(*flatten_bytes(block["text"]))
        return keys, block["doc_id"].to_numpy()[rows]

    def stretches(self, block: pa.Table, repeated_keys: RepeatedKeys) -> pa.Table:
        data, offsets = flatten_bytes(block["text"])
        keys, rows, starts, ends = self._anchor_runs(data, offsets)
        shared_runs, key_indices = repeated_keys.find(keys)
        starts = starts[shared_runs]
        ends = ends[shared_runs]
        owners = repeated_keys.first_ids[key_indices]
        # Round up to a power of four so that adjacent anchors in a passage get the same number of salts.
        shards_needed = np.maximum(
            repeated_keys.counts[key_indices] / _OCCURRENCES_PER_SHARD, 1
        )
        salt_counts = np.minimum(
            4 ** np.ceil(np.log2(shards_needed) / 2), self.widest
        ).astype(np.int32)
        segment_offsets = find_run_offsets(
            np.cumsum(starts != np.roll(ends, 1)), owners, salt_counts
        )
        first_runs = segment_offsets[:-1]
        last_runs = segment_offsets[1:] - 1
        columns = _locate_in_documents(block, offsets, starts[first_runs])
        columns["text"] = _extract_byte_ranges(
            data, starts[first_runs], ends[last_runs] + self.window - 1
        )
        return pa.table(
            columns | {"owner": owners[first_runs], "spread": salt_counts[first_runs]}
        )

    def _anchor_runs(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the key, row and range of window start positions for each run of windows with the same anchor."""
        runs = []
        for batch_slice in slices(np.diff(offsets), _HASH_BATCH_SIZE):
            batch_offsets = offsets[batch_slice.start : batch_slice.stop + 1]
            anchors = self._smallest_hashes(data[batch_offsets[0] : batch_offsets[-1]])
            boundaries = np.concatenate(
                [
                    find_run_offsets(anchors) + batch_offsets[0],
                    batch_offsets[:-1],
                    batch_offsets[1:] - self.window + 1,
                ]
            )
            boundaries.sort(kind="stable")
            rows = np.searchsorted(batch_offsets, boundaries[:-1], "right") - 1
            is_valid = (boundaries[:-1] < boundaries[1:]) & (
                boundaries[:-1] + self.window <= batch_offsets[rows + 1]
            )
            starts = boundaries[:-1][is_valid]
            ends = boundaries[1:][is_valid]
            keys = (
                mix64(anchors[starts - batch_offsets[0]]) >> (64 - self.key_bits)
            ).astype(np.int64)
            runs.append((keys, rows[is_valid] + batch_slice.start, starts, ends))
        return [np.concatenate(column) for column in zip(*runs, strict=True)]

    def _smallest_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the smallest hash among its substrings of ``anchor`` bytes."""
        offsets = [*range(0, self.anchor - 8, 8), self.anchor - 8]
        multipliers = (
            mix64(
                np.arange(1, len(offsets) + 2, dtype=np.uint64)
                + np.uint64(self.seed << 32)
            )
            | 1
        )
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        words ^= words >> 29
        words *= multipliers[-1]
        words ^= words >> 32
        hashes = np.zeros(len(data) - self.anchor + 1, np.uint64)
        for offset, multiplier in zip(offsets, multipliers, strict=False):
            hashes += words[offset : offset + len(hashes)] * multiplier
        span = 1
        target_span = self.window - self.anchor + 1
        while step := min(span, target_span - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes


def _run_search_pass(blocks: DocumentBlocks, router: _ShardRouter) -> DataFrame:
    """Run one search pass, returning matches (non-null ``end``) and unresolved segments (non-null ``text``)."""
    segments = blocks.with_repeats(
        router.keys_of,
        router.key_bits,
        router.stretches,
        f"{_SEGMENT_SCHEMA}, owner long, spread int",
    )
    salts_expr = "IF(doc_id = owner, sequence(0, spread - 1), array(pmod(hash(doc_id, start), spread)))"
    shard_expr = f"pmod(bigint(hash(owner)) + salt, {blocks.count})"
    return (
        segments.selectExpr("*", f"explode({salts_expr}) AS salt")
        .selectExpr(
            *DOCUMENT_KEY,
            "start",
            "text",
            f"{shard_expr} AS shard",
            "doc_id > owner AS is_later",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "is_later")
        .mapInArrow(
            lambda batches: _search_shards(batches, router.window),
            f"{_SEGMENT_SCHEMA}, end long",
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard's owner segments, which are sorted first, then match its other segments against the index."""
    sub_batches = (
        batch[start:end]
        for batch in split_batches(batches, "text")
        for start, end in pairwise(
            find_run_offsets(np.asarray(batch["shard"]), np.asarray(batch["is_later"]))
        )
    )
    for (_, is_later), group in groupby(
        sub_batches,
        lambda batch: (batch["shard"][0].as_py(), batch["is_later"][0].as_py()),
    ):
        if not is_later:
            index = RunLengthIndex(
                *flatten_bytes(pa.Table.from_batches(group)["text"]), window
            )
            continue
        for sub_batch in group:
            yield from _match_segments(sub_batch, index)


def _match_segments(
    segments: pa.RecordBatch, index: RunLengthIndex
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(segments["text"])
    trailing_bytes = index.longest - 1
    is_match = index.matching_statistics(data, offsets) == index.longest

    starts, ends = find_true_runs(is_match)
    locations = _locate_in_documents(segments, offsets, starts)
    ends = locations["start"] + ends - starts + trailing_bytes
    yield pa.record_batch(
        locations | {"text": pa.nulls(len(starts), pa.binary()), "end": ends}
    )

    is_unresolved = ~is_match
    is_unresolved[offsets[1:, None] - 1 - np.arange(trailing_bytes)] = False
    starts, ends = find_true_runs(is_unresolved)
    unresolved_columns = {
        "text": _extract_byte_ranges(data, starts, ends + trailing_bytes),
        "end": pa.nulls(len(starts), pa.int64()),
    }
    yield pa.record_batch(
        _locate_in_documents(segments, offsets, starts) | unresolved_columns
    )


def _locate_in_documents(
    segments: pa.Table | pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict:
    """Map positions in the segments' flattened bytes to document keys and offsets within those documents."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    columns = {
        name: segments[name].to_numpy()[rows] for name in (*DOCUMENT_KEY, "start")
    }
    return columns | {"start": columns["start"] + positions - offsets[rows]}


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return build_binary_array(
        data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def _cut(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge each document's matched spans and remove them from its text. Assumes that no spans are nested."""
    removed_spans = (
        matches.groupBy(*DOCUMENT_KEY)
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS found"))
        .selectExpr(
            *DOCUMENT_KEY,
            "filter(found, (span, i) -> i = 0 OR span.start > found[i - 1].end).start AS start",
            "filter(found, (span, i) -> i = size(found) - 1 OR span.end < found[i + 1].start).end AS end",
        )
    )
    kept_segments_expr = """zip_with(
        array_prepend(end, 0L), array_append(start, bigint(length(text))),
        (after, before) -> string(substring(text, after + 1, before - after)))"""
    return lookup(texts, removed_spans, DOCUMENT_KEY, "left").selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "nvl(arrays_zip(start, end), array()) AS removed",
        f"IF(start IS NULL, text, binary(array_join({kept_segments_expr}, ''))) AS kept",
    )
