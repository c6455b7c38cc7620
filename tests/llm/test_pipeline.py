"""Tests for the corpus pipeline, using synthetic documents with a test case for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from labtrail.llm import bpe
from labtrail.llm.chunks import read_tokenizer
from labtrail.llm.queries import BYTE_TOKENIZER
from labtrail.workspace import materialize
from tests.llm.corpus import generate_text, table

DOCUMENT_SCHEMA = (
    {"doc_id": pa.int64()}
    | dict.fromkeys(("text", "lang", "source"), pa.string())
    | {"n_chars": pa.int64()}
)


def write_benchmark(data_dir, texts: list[str]) -> None:
    columns = {
        "item_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), data_dir / "benchmark.parquet")


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    benchmark_text = generate_text(rng, 30)
    clean_docs = {doc_id: generate_text(rng, 200) for doc_id in (0, 1, 2, None)} | {
        3: generate_text(rng, 50_000)
    }
    dirty_docs = {
        10: None,
        11: "",
        12: "1 + 2",
        20: clean_docs[0],
        21: clean_docs[1] + " ka",
        30: f"{generate_text(rng, 99)} {benchmark_text}",
    }
    rows = [
        *clean_docs.items(),
        *dirty_docs.items(),
        (2, clean_docs[2]),
        (40, "kalo mi ka@example.org ren"),
    ]
    docs_df = table(
        spark,
        [(doc_id, text, doc_id and "aa" or None, None, None) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )
    write_benchmark(tmp_path, [benchmark_text])

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs_df = output_df
    assert dropped_ids == {
        "language_id": [10, 11, 12],
        "near_duplicates": [2, 20, 21],
        "decontamination": [30],
        "pii": [],
    }

    encoded_df = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path))
    decoded_rows = bpe.decode(encoded_df, read_tokenizer(BYTE_TOKENIZER)).collect()
    assert {row.doc_id: row.text for row in decoded_rows} == clean_docs | {
        40: "kalo mi [EMAIL] ren"
    }
    assert all(row.round_trips for row in decoded_rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(
        pa.schema(DOCUMENT_SCHEMA).empty_table(), tmp_path / "documents.parquet"
    )
    write_benchmark(tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
