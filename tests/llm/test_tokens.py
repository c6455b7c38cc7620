import hashlib
import json
import random
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from labtrail.llm import bpe, chunks, queries
from labtrail.llm.token_files import TokenFileLayout, read_tokens, write_tokens
from tests.llm.corpus import (
    collect_multiset,
    documents,
    generate_text,
    load_sample_documents,
    table,
    text_hash,
)


def load_config_and_tokenizer(name: str) -> tuple[dict, Tokenizer]:
    config = chunks.read_tokenizer(name)
    return config, Tokenizer.from_str(json.dumps(config))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(10)
    fragments = "a The 's 'LL ' . , ... 12 × é é ΑΣ İ 語 😀 \0 <|endoftext|> <|startoftext|> <|endof ࢏".split()
    fragments += [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        ".\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\x1c",
        " ",
        "　",
        "́",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    texts += [
        " ".join(
            f"{letter}a{letter} {letter}" for letter in map(chr, range(0x41, 0x460))
        )
    ]
    texts += [generate_text(rng, 60_000), "a" * 50_001, " " * 5000, "", None]
    return [*enumerate(texts, -2), (0, texts[2]), (0, "same id"), (None, "no id")]


def test_encoding_and_decoding_match_reference_tokenizer(spark):
    config, tokenizer = load_config_and_tokenizer(queries.BYTE_TOKENIZER)
    rows = make_edge_case_rows()
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows).selectExpr("*", "1 AS token_ids"), config),
        config,
    )
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), row.text, row.block)
        for row in decoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(encode_token_ids(tokenizer, text)), text or "", "extra")
        for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    config, tokenizer = load_config_and_tokenizer(queries.BYTE_TOKENIZER)
    rng = random.Random(11)
    token_sequences = [
        rng.choices([*range(256), 50256, 60000, 4000], k=12) for _ in range(300)
    ]
    encoded_df = table(
        spark,
        [(ids,) for ids in [*token_sequences, None, [None, -1, 64]]],
        {"token_ids": pa.list_(pa.int32())},
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in token_sequences
    ] + ["", "a"]
    assert collect_multiset(bpe.decode(encoded_df, config).select("text")) == Counter(
        zip(expected)
    )


def test_merges_apply_by_rank_then_left_to_right():
    merges = {(1, 1): (1, 5), (1, 2): (0, 6), (5, 6): (2, 7)}
    assert bpe.merge_symbols([1, 1, 1], merges) == [5, 1]
    assert bpe.merge_symbols([1, 1, 2], merges) == [1, 6]
    assert bpe.merge_symbols([1, 1, 1, 2], merges) == [7]
    assert bpe.merge_symbols([], merges) == []


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), chunks.read_tokenizer(queries.WORD_TOKENIZER))


def test_chunking_is_supported_only_for_known_tokenizers():
    for name in (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER):
        config = chunks.read_tokenizer(name)
        assert chunks.supports_chunking(config)
        assert not chunks.supports_chunking(config | {"pre_tokenizer": None})
        assert not chunks.supports_chunking(
            config | {"added_tokens": [config["added_tokens"][0] | {"content": "a b"}]}
        )


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "_CACHED_CHUNKS", 8)
    encoder = chunks.ChunkEncoder(
        lambda batch: [len(chunk).to_bytes(4, "little") for chunk in batch], cut=True
    )
    texts = pa.array(["".join(" " + "x" * length for length in range(1, 50))])
    assert [encoder.encode(texts)[0].tolist() for _ in range(2)] == [
        list(range(2, 51))
    ] * 2


def test_round_trip_query(spark, sample_data):
    _, tokenizer = load_config_and_tokenizer(queries.BYTE_TOKENIZER)
    expected = Counter()
    for doc_id, text in load_sample_documents(sample_data / "sf0.001"):
        ids = encode_token_ids(tokenizer, text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected[doc_id, len(ids), *digests] += 1
    assert (
        collect_multiset(queries.bpe_round_trip(spark, str(sample_data / "sf0.001")))
        == expected
    )


@pytest.mark.parametrize(
    ("name", "encoding", "stored_as"),
    [
        (queries.WORD_TOKENIZER, "dictionary", "PLAIN_DICTIONARY"),
        (queries.BYTE_TOKENIZER, "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_token_files_store_all_ids_in_order(
    spark, settings, tmp_path, name, encoding, stored_as
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    config, tokenizer = load_config_and_tokenizer(name)
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is None, row[0], text_hash(row[1])),
    )
    layout = TokenFileLayout(encoding, row_group_bytes=16 << 10, page_docs=8)
    write_tokens(documents(spark, rows), str(tmp_path), config, 1, layout)

    token_sequences = [[*encode_token_ids(tokenizer, text), 1] for _, text in rows]
    offsets = accumulate(map(len, token_sequences), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_sequences, strict=False)
    ]
    assert (
        list(map(tuple, read_tokens(spark, str(tmp_path)).orderBy("start").collect()))
        == expected
    )

    files = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [
        ids for file in files for ids in file.read()["token_ids"].to_pylist()
    ] == token_sequences
    assert sum(file.num_row_groups for file in files) > len(files) > 1
    id_column, *_, token_column = (
        files[0].metadata.row_group(0).column(i) for i in range(5)
    )
    assert stored_as in token_column.encodings
    assert id_column.has_column_index and token_column.has_offset_index


def test_token_files_support_predicate_pushdown_and_reject_overwrites(
    spark, settings, tmp_path
):
    config, _ = load_config_and_tokenizer(queries.WORD_TOKENIZER)
    docs_df = documents(spark, [(doc_id, "some words") for doc_id in range(3000)])
    write_tokens(docs_df, str(tmp_path), config, 1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, str(tmp_path), config, 1)

    settings({"spark.sql.adaptive.enabled": False})
    filtered_df = read_tokens(spark, str(tmp_path)).filter("doc_id = 1234")
    assert [row.start for row in filtered_df.collect()] == [3 * 1234]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= TokenFileLayout().page_docs


def test_heavily_duplicated_row_spans_multiple_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    config, _ = load_config_and_tokenizer(queries.WORD_TOKENIZER)
    docs_df = spark.range(0, 6000, 1, 24).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id", "'some words' AS text"
    )
    write_tokens(docs_df, str(tmp_path), config, 1)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "tokens").glob("*.parquet")
        )
        < 1500
    )
    stored_df = read_tokens(spark, str(tmp_path)).select("start", "doc_id")
    assert collect_multiset(stored_df) == Counter(
        zip(range(0, 18_000, 3), [*range(1, 6000, 2)] + [None] * 3000, strict=True)
    )


def test_stored_tokens_query(spark, sample_data):
    _, tokenizer = load_config_and_tokenizer(queries.WORD_TOKENIZER)
    expected, offset = Counter(), 0
    for doc_id, text in sorted(load_sample_documents(sample_data / "sf0.001")):
        ids = [*encode_token_ids(tokenizer, text), 1]
        expected[
            doc_id,
            offset,
            len(ids),
            zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids)),
        ] += 1
        offset += len(ids)
    assert (
        collect_multiset(queries.stored_tokens(spark, str(sample_data / "sf0.001")))
        == expected
    )


def test_empty_table(spark, tmp_path):
    config, _ = load_config_and_tokenizer(queries.BYTE_TOKENIZER)
    assert bpe.decode(bpe.encode(documents(spark, []), config), config).isEmpty()
    write_tokens(documents(spark, []), str(tmp_path), config, 1)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
