import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from labtrail.llm import queries
from labtrail.llm.decontamination import _words, drop_contaminated, find_contamination
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_multiset,
    run_reference_query,
    documents,
    generate_text,
    table,
)
from tests.plans import get_explain_plan

BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def words_of(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: list[tuple], items: list[tuple]) -> Counter:
    ngram_index = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    results = Counter()
    for doc_id, text in set(rows):
        words = words_of(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results[
            doc_id,
            len(words),
            tuple(sorted(hit_positions)),
            tuple(sorted(item_ids - {None})),
            contaminated,
        ] += 1
    return results


def found(spark, rows: list[tuple], items: list[tuple], **options: int) -> Counter:
    result = find_contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA), **options
    ).collect()
    return Counter(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids), r.contaminated)
        for r in result
    )


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 30_000}], ids=["one_part", "several_parts"]
)
def test_matches_brute_force(spark, options):
    rng = random.Random(7)
    items = list(
        enumerate(generate_text(rng, size) for size in (12, 13, 14, 40, 60, 60))
    )
    items += [(10, "Solo"), (11, "Two Éclairs"), (12, "z " * 20), (13, ""), (14, None)]
    items += [(None, "no id"), (20, items[3][1])]
    texts = [
        f"{generate_text(rng, 9)} {text[rng.randint(0, 9) : rng.randint(60, 400)]} ka"
        for _, text in items[:6] * 9
    ]
    texts += [text for _, text in items] + [
        "SOLO",
        "two éclairs",
        "TWO-Éclairs",
        "z " * 12,
        "z " * 500,
        "😀 solo",
    ]
    texts += [
        "solo" + " y" * 19,
        "solo" + " y" * 20,
        f"{generate_text(rng, 100_000)} {items[1][1]}",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "solo"),
        (None, "no id"),
        (None, None),
    ]
    assert found(spark, rows, items + items[:2], **options) == brute_force(rows, items)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a b")], [])],
    ids=["corpus", "benchmark"],
)
def test_empty_tables(spark, rows, items):
    assert found(spark, rows, items) == brute_force(rows, items)


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [
        (1, "all clear"),
        (1, "all clear"),
        (2, "fine"),
        (None, None),
        (3, "leak" + " y" * 20),
    ]
    docs = documents(spark, [*clean_rows, (2, "a leak"), (None, "LEAK")])
    decontaminated = drop_contaminated(
        docs, table(spark, [(1, "leak")], BENCHMARK_SCHEMA)
    )
    assert decontaminated.dtypes == docs.dtypes
    assert collect_multiset(decontaminated.select("doc_id", "text")) == Counter(
        clean_rows
    )


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    expected = run_reference_query(data_dir, "benchmark_contamination")
    assert_same_rows(queries.benchmark_contamination(spark, str(data_dir)), expected)


def test_tokenizer_splits_on_ascii_separators_without_regexp_extract(spark, capsys):
    # Synthetic texts covering every control character and symbol.
    texts = [
        None,
        "",
        *(
            f"{char}Ab{char}{char}c{suffix}"
            for char in map(chr, range(256))
            for suffix in (char, "É😀")
        ),
    ]
    tokenized = documents(spark, list(enumerate(texts))).select("doc_id", _words())
    assert [
        tuple(map(str.encode, row.words)) for row in sorted(tokenized.collect())
    ] == list(map(words_of, texts))
    assert "regexp_extract" not in get_explain_plan(
        spark.range(1).selectExpr("string(id) AS text").select(_words()), capsys
    )
