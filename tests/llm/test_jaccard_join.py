import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from labtrail.llm import queries
from labtrail.llm.components import connected_components
from labtrail.llm.jaccard_join import (
    ChosenPathConfig,
    deduplicate_by_class,
    similarity_classes,
)
from labtrail.llm.shingles import sample, shingle_sets
from tests.llm.corpus import (
    collect_multiset,
    documents,
    generate_text,
    load_sample_documents,
)


def brute_force(rows: list[tuple]) -> Counter:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower()) or [text]
        if doc_id is not None:
            shingles[doc_id] = (
                {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
                if text
                else set()
            )
    degrees = Counter()
    classes = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            degrees.update([left, right])
            merged = classes[left] | classes[right]
            classes.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, min(classes[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_words = generate_text(rng, 110).split()
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 40_000)
    unique_words = [f"w{number}" for number in range(400)]
    texts = [
        *(
            " ".join(
                f"x{variant}" if rng.random() < 0.012 else word for word in base_words
            )
            for variant in range(70)
        ),
        *(f"{passage} {generate_text(rng, 30)}" for _ in range(80)),
        # A chain in which only adjacent documents are similar, a pair at the threshold and a pair just below it.
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(unique_words[300:end]) for end in (344, 354)),
        *(" ".join(unique_words[360:end]) for end in (387, 394)),
        *[
            long_text,
            long_text + " more",
            "Two Words",
            "two, words!",
            "?!",
            "?!",
            "...",
            "",
            "",
            None,
            None,
        ],
    ]
    texts += texts[70:80]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [*rows, rows[0], (None, texts[0])]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "search": ChosenPathConfig(bucket_nodes=6, max_depth=3),
            "tile_shingles": 10_000,
        },
    ],
    ids=["defaults", "deep_and_tiled"],
)
def test_classes_and_degrees_match_brute_force(spark, settings):
    rows = make_edge_case_corpus()
    assert collect_multiset(
        similarity_classes(documents(spark, rows), **settings)
    ) == brute_force(rows)


def test_query_matches_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    assert collect_multiset(
        queries.near_duplicate_classes(spark, str(data_dir))
    ) == brute_force(load_sample_documents(data_dir))


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    rows = [
        (2, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (3, None),
        (None, "a b c"),
        (4, "one"),
        (4, "other"),
    ]
    docs = documents(spark, rows)
    deduplicated = deduplicate_by_class(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated.select("doc_id")) == Counter(
        [(1,), (3,), (None,), (4,)]
    )


def test_empty_table(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()


def test_sample_collision_rate_approximates_jaccard_similarity():
    words = [f"w{number}" for number in range(104)]
    shingles = shingle_sets(pa.array([" ".join(words), " ".join(words[:84])]), 5)
    left, right = sample(shingles, np.arange(1, 5000, dtype=np.uint64))
    assert (left == right).mean() == pytest.approx(0.8, abs=0.02)


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathConfig(recall=0.5).runs
        < ChosenPathConfig(recall=0.99).runs
        < ChosenPathConfig().runs
    )
    assert ChosenPathConfig(threshold=1).runs == 1


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)] + [
        (99, n) for n in range(50, 60)
    ]
    components = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    ).rows
    assert collect_multiset(components) == Counter(
        [(n, 0) for n in range(1, 40)] + [(n, 50) for n in (*range(51, 60), 99)]
    )
