import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtrail.llm import queries, suffix_dedup
from labtrail.llm.arrays import flatten_bytes
from labtrail.llm.repeats import DocumentBlocks, RepeatedKeys, _ShuffleCodec
from labtrail.llm.run_length_index import RunLengthIndex
from tests.llm.corpus import (
    collect_multiset,
    documents,
    generate_text,
    load_sample_documents,
)


def brute_force(rows: list[tuple], min_bytes: int = 50) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[start : start + min_bytes], doc_id)
    results = []
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_bytes]] < doc_id
            ):
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        deduped_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
                deduped_bytes,
            )
        )
    return results


def found(spark, rows: list[tuple], **options: int) -> Counter:
    result = suffix_dedup.remove_repeated_bytes(
        documents(spark, rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(3)
    source = generate_text(rng, 300)
    shared_line = generate_text(rng, 12)
    long_text = generate_text(rng, 30_000)
    excerpts = [
        source[start : start + rng.randint(30, 200)]
        for start in rng.choices(range(1500), k=120)
    ]
    texts = [
        *(
            generate_text(rng, 3)
            + excerpt
            + rng.choice(["", "é", "è"])
            + rng.choice(excerpts)
            for excerpt in excerpts
        ),
        *(
            f"{generate_text(rng, 2)} {shared_line} {generate_text(rng, 2)}"
            for _ in range(400)
        ),
        *[
            long_text,
            long_text[:90_000] + "!" + long_text[90_000:],
            source,
            source,
            "a" * 3000,
            "a" * 50,
            "a" * 49,
            "\0" * 60,
        ]
        * 2,
        *["語" * 40 + "一", "語" * 40 + "丁", 2 * generate_text(rng, 30), "", None],
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -9))
    return [
        *rows,
        rows[0],
        rows[-1],
        (rows[-1][0], source),
        (None, source),
        (2**63 - 1, shared_line),
        (-(2**63), shared_line),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 40_000}], ids=["defaults", "many_shards"]
)
def test_matches_brute_force(spark, options):
    rows = make_edge_case_corpus()
    assert found(spark, rows, **options) == Counter(brute_force(rows))


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SPARE_KEY_BITS", 0)
    rng = random.Random(4)
    rows = [(doc_id, "".join(rng.choices("ab", k=60))) for doc_id in range(40)]
    assert found(spark, rows, min_bytes=13) == Counter(brute_force(rows, 13))


def test_shard_count_scales_with_duplicate_group_size(spark, monkeypatch):
    def emit_shard_as_end(batches, _window):
        for batch in batches:
            yield batch.select(["doc_id", "text_hash", "start", "text"]).append_column(
                "end", batch["shard"]
            )

    def count_shards(n_copies: int) -> int:
        duplicates_df = spark.range(n_copies).selectExpr(
            "id AS doc_id",
            "0L AS text_hash",
            "0L AS start",
            "binary(repeat('a', 50)) AS text",
        )
        router = suffix_dedup._ShardRouter(
            window=50, anchor=28, seed=0, key_bits=40, widest=40
        )
        return (
            suffix_dedup._run_search_pass(
                DocumentBlocks(duplicates_df, 2 * n_copies), router
            )
            .select("end")
            .distinct()
            .count()
        )

    monkeypatch.setattr(suffix_dedup, "_search_shards", emit_shard_as_end)
    assert [count_shards(n_copies) for n_copies in (100, 400, 1500, 6000)] == [
        1,
        4,
        16,
        40,
    ]


def test_group_spanning_many_shards_matches_brute_force(spark):
    rng = random.Random(9)
    shared_line = generate_text(rng, 15)
    rows = [
        (doc_id, f"{generate_text(rng, 1)} {shared_line} {generate_text(rng, 1)}")
        for doc_id in range(3000)
    ]
    assert found(spark, rows, block_bytes=40_000) == Counter(brute_force(rows))


def test_packed_counts_round_trip_within_tolerance():
    counts = np.array([1, 2, 3, 128, 255, 256, 1000, 10**6, 10**12])
    codec = _ShuffleCodec(keys_per_bucket=100, lowest_id=0, highest_id=9)
    zeros = np.zeros_like(counts)
    _, unpacked = codec.unpack(
        codec.pack(zeros, RepeatedKeys(np.arange(len(counts)), zeros, counts))
    )
    assert np.all((counts <= unpacked.counts) & (unpacked.counts < 1.2 * counts))


def test_query_matches_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    assert collect_multiset(queries.repeated_bytes(spark, str(data_dir))) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force(
            load_sample_documents(data_dir)
        )
    )


def test_empty_table(spark):
    assert not found(spark, [])


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=5),
    st.lists(st.text("abc", max_size=30), max_size=4),
)
def test_matching_statistics_equal_longest_match_lengths(indexed_texts, query_texts):
    index = RunLengthIndex(*flatten_bytes(pa.array(indexed_texts)), longest=9)
    expected = [
        max(
            length
            for length in range(min(9, len(text) - i) + 1)
            if any(
                text[i : i + length] in indexed_text for indexed_text in indexed_texts
            )
        )
        for text in query_texts
        for i in range(len(text))
    ]
    assert (
        index.matching_statistics(
            *flatten_bytes(pa.array(query_texts, pa.string()))
        ).tolist()
        == expected
    )


def test_duplicates_add_at_most_two_index_runs():
    text = generate_text(random.Random(5), 200)
    single_index, duplicated_index = (
        RunLengthIndex(*flatten_bytes(pa.array([text] * n_copies)), 50)
        for n_copies in (1, 50)
    )
    assert duplicated_index.n_runs <= single_index.n_runs + 2
