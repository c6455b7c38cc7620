"""Find the first document containing each hashed segment of a corpus.

This joins the corpus with an aggregate of itself, with several join keys per line of text. To keep
the join smaller than the corpus, the text is shuffled only once and the keys are packed as binary:

1. Documents are hash-partitioned into blocks, which spreads groups of duplicates evenly.
2. Each block emits each distinct key once, with its minimum id, to the bucket for that key range.
   A hot key therefore costs at most one record per block.
3. Buckets return only the keys that occur in more than one document.
4. Each block is cogrouped with its responses and passed to the caller's function.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    get_parent_indices,
    find_run_offsets,
)
from labtrail.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
_MAX_SHRINK_FACTOR = 8
_BLOCKS_PER_BUCKET = 3
_BYTES_PER_ROW = 32
_MESSAGE_SCHEMA = "block int, bucket int, records binary"
#: Counts are encoded as a one-byte index into this log scale, which rounds up by less than 20% and keeps 1 exact.
_COUNT_SCALE = (2 ** np.arange(0, 63, 0.25)).astype(np.int64)


class RepeatedKeys(NamedTuple):
    """Keys in ascending order, each with its minimum document id and approximate occurrence count."""

    keys: np.ndarray
    first_ids: np.ndarray
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` that are present, and their positions in ``self.keys``."""
        positions = np.searchsorted(self.keys, keys)
        matched = np.flatnonzero(np.append(self.keys, -1)[positions] == keys)
        return matched, positions[matched]


class DocumentBlocks:
    """Rows with a ``doc_id`` and a string or binary ``text``, hash-partitioned into blocks of about ``block_bytes``.

    Smaller blocks are used when needed to spread the work across the session's shuffle partitions.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.n_bytes, self._lowest_id, self._highest_id = rows.selectExpr(
            f"nvl(sum(nvl(octet_length(text), 0) + {_BYTES_PER_ROW}), 0)",
            "nvl(min(doc_id), 0)",
            "nvl(max(doc_id), 0)",
        ).first()
        min_blocks = min(
            get_shuffle_partitions(rows.sparkSession),
            self.n_bytes * _MAX_SHRINK_FACTOR // block_bytes,
        )
        self.count = max(self.n_bytes // block_bytes + 1, min_blocks)
        self._rows = rows.withColumn(
            "block", F.pmod(F.xxhash64(*rows.columns), F.lit(self.count)).cast("int")
        )

    def with_repeats(
        self,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        key_bits: int,
        process_block: Callable[[pa.Table, RepeatedKeys], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_block`` to each block and those of its keys that occur in multiple documents.

        ``extract_keys`` returns a block's keys, uniformly distributed below ``2 ** key_bits``, and their document ids.
        """
        keys_per_bucket = ((1 << key_bits) - 1) // (
            self.count // _BLOCKS_PER_BUCKET + 2
        ) + 1
        codec = _ShuffleCodec(keys_per_bucket, self._lowest_id, self._highest_id)

        def build_requests(block: pa.Table) -> pa.Table:
            entries = _aggregate_by_key(*extract_keys(block))
            return codec.pack(
                np.full(len(entries.keys), block["block"][0].as_py()), entries
            )

        def resolve_requests(requests: pa.Table) -> pa.Table:
            return codec.pack(*_find_repeated_keys(*codec.unpack(requests)))

        def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            return process_block(block, codec.unpack(responses.sort_by("bucket"))[1])

        blocks = self._rows.repartition("block").groupBy("block")
        responses = (
            blocks.applyInArrow(build_requests, _MESSAGE_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(resolve_requests, _MESSAGE_SCHEMA)
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            apply_responses, schema
        )


def _aggregate_by_key(keys: np.ndarray, ids: np.ndarray) -> RepeatedKeys:
    """Aggregate to one entry per key. A key that occurs in only one document gets a count of 1."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    offsets = find_run_offsets(keys)
    min_ids = np.minimum.reduceat(ids, offsets[:-1])
    max_ids = np.maximum.reduceat(ids, offsets[:-1])
    return RepeatedKeys(
        keys[offsets[:-1]], min_ids, np.where(min_ids < max_ids, np.diff(offsets), 1)
    )


def _find_repeated_keys(
    blocks: np.ndarray, requests: RepeatedKeys
) -> tuple[np.ndarray, RepeatedKeys]:
    """Return each repeated key's global aggregates for every requesting block, sorted by block and key."""
    order = np.argsort(requests.keys, kind="stable")
    offsets = find_run_offsets(requests.keys[order])
    key_indices = get_parent_indices(offsets)
    first_ids = np.minimum.reduceat(requests.first_ids[order], offsets[:-1])
    counts = np.add.reduceat(requests.counts[order], offsets[:-1])
    repeated = np.flatnonzero(counts[key_indices] > 1)
    repeated = repeated[np.argsort(blocks[order[repeated]], kind="stable")]
    return blocks[order[repeated]], RepeatedKeys(
        requests.keys[order[repeated]],
        first_ids[key_indices[repeated]],
        counts[key_indices[repeated]],
    )


@dataclass(frozen=True)
class _ShuffleCodec:
    """Packs entries into one row per block and bucket, using the minimum byte width for each field's range."""

    keys_per_bucket: int
    lowest_id: int
    highest_id: int

    @property
    def widths(self) -> list[int]:
        return [
            (max_value.bit_length() + 7) // 8
            for max_value in (
                self.keys_per_bucket,
                self.highest_id - self.lowest_id,
                255,
            )
        ]

    def pack(self, blocks: np.ndarray, entries: RepeatedKeys) -> pa.Table:
        buckets, relative_keys = np.divmod(entries.keys, self.keys_per_bucket)
        fields = (
            relative_keys,
            entries.first_ids - self.lowest_id,
            np.searchsorted(_COUNT_SCALE, entries.counts),
        )
        field_bytes = (
            field.astype("<i8").view(np.uint8).reshape(-1, 8) for field in fields
        )
        records = np.hstack(
            [
                field[:, :width]
                for field, width in zip(field_bytes, self.widths, strict=True)
            ]
        )
        offsets = find_run_offsets(blocks, buckets)
        return pa.table(
            {
                "block": blocks[offsets[:-1]].astype(np.int32),
                "bucket": buckets[offsets[:-1]].astype(np.int32),
                "records": build_binary_array(
                    records.ravel(), offsets * sum(self.widths)
                ),
            }
        )

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, RepeatedKeys]:
        data, offsets = flatten_bytes(messages["records"])
        message_indices = get_parent_indices(offsets // sum(self.widths))
        relative_keys, relative_ids, count_indices = (
            np.pad(field, ((0, 0), (0, 8 - field.shape[1]))).ravel().view("<i8")
            for field in np.hsplit(
                data.reshape(-1, sum(self.widths)), np.cumsum(self.widths[:-1])
            )
        )
        keys = (
            messages["bucket"].to_numpy().astype(np.int64)[message_indices]
            * self.keys_per_bucket
            + relative_keys
        )
        return messages["block"].to_numpy()[message_indices], RepeatedKeys(
            keys, relative_ids + self.lowest_id, _COUNT_SCALE[count_indices]
        )
