import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import regex

from labtrail.llm import language_id, queries
from tests.llm.corpus import (
    collect_multiset,
    documents,
    generate_text,
    table,
    text_hash,
)

TRAINING_SCHEMA = {"lang": pa.string(), "text": pa.string()}
# Synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ren tu".split(),
    "bb": "zö prü ka schw ich".split(),
    "cc": "да не ко ли 語".split(),
}


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def extract_words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def brute_force(training: list[tuple], texts: list[str | None]) -> list[tuple]:
    orders = (0, 4, 3, 2, 1)
    counts = {
        (lang, order): Counter() for lang in SYLLABLES_BY_LANGUAGE for order in orders
    }
    for (lang, order), counter in counts.items():
        counter.update(
            f
            for label, text in training
            if label == lang
            for w in extract_words(text)
            for f in features(w, order)
        )
    totals = {key: counter.total() for key, counter in counts.items()}
    unseen_prob = len(counts) / 4_000_000 / 10

    def score_word(word: str, lang: str) -> float:
        for order in orders:
            if known_features := [
                f
                for f in features(word, order)
                if any(counts[other, order][f] for other in SYLLABLES_BY_LANGUAGE)
            ]:
                return sum(
                    math.log(
                        counts[lang, order][f] / totals[lang, order] or unseen_prob
                    )
                    for f in known_features
                ) / len(known_features)
        return 0

    def predict_language(word_counts: Counter) -> tuple:
        log_scores = {
            lang: sum(
                score_word(word, lang) * count for word, count in word_counts.items()
            )
            for lang in SYLLABLES_BY_LANGUAGE
        }
        likelihoods = {
            lang: math.exp(log_score / word_counts.total())
            for lang, log_score in log_scores.items()
        }
        return max(likelihoods, key=likelihoods.get), pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values())
        )

    return [
        (
            predict_language(Counter(extract_words(text)))
            if extract_words(text)
            else ("und", 0)
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(12)
    return [
        (lang, generate_text(rng, 30, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(8)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    ignored_rows = [(None, "ka lo"), ("dd", None), ("dd", "123"), training[0]]
    return language_id.train(table(spark, training + ignored_rows, TRAINING_SCHEMA))


def test_scores_match_brute_force(spark, training, model):
    rng = random.Random(13)
    texts = [
        generate_text(rng, size, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
        for size in (1, 3, 40)
    ]
    texts += [
        texts[0],
        f"{texts[2]} {generate_text(rng, 80_000, SYLLABLES_BY_LANGUAGE['bb'])}",
        "KALO«ZÖ»12да",
        "xöx",
        "qqq",
        "İé",
    ]
    texts += [None, "", "123 !? 😀 ́ ²"]
    predictions = (
        language_id.identify(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == brute_force(
        training, texts
    )


def test_filters_out_low_confidence_texts(spark, model):
    docs_df = documents(
        spark,
        [
            (1, "kalo miren tu"),
            (1, "kalo miren tu"),
            (None, "да не"),
            (2, "qqq"),
            (3, None),
        ],
    )
    filtered_df = language_id.filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df.select("doc_id", "score")) == Counter(
        [(1, "extra"), (1, "extra"), (None, "extra")]
    )


def test_training_respects_sample_and_feature_limits(spark, training, model):
    labelled_df = table(spark, training, TRAINING_SCHEMA)
    assert (
        len(language_id.train(labelled_df, texts_per_language=1).features)
        < len(model.features) / 2
    )
    assert 0 < len(language_id.train(labelled_df, max_features=300).features) <= 300


def test_samples_frequent_language_without_ranking_all_rows(spark, monkeypatch):
    labelled_df = spark.range(200_000).selectExpr(
        "IF(id < 10, 'aa', 'bb') AS lang", "string(id div 2) AS text"
    )
    hashes = [text_hash(str(i)) for i in range(100_000)]
    original_fn = language_id._reaching
    ranked_row_counts = []

    def record_row_count(df, n_texts):
        ranked_row_counts.append(df.count())
        return original_fn(df, n_texts)

    monkeypatch.setattr(language_id, "_reaching", record_row_count)
    assert language_id._compute_sample_thresholds(labelled_df, 2000) == {
        "aa": max(hashes[:5]),
        "bb": sorted(hashes[5:])[1999],
    }
    assert max(ranked_row_counts) < 2.2 * 2000


def test_empty_tables(spark, model):
    assert language_id.identify(documents(spark, []), model).isEmpty()
    empty_model = language_id.train(table(spark, [], TRAINING_SCHEMA))
    assert (
        language_id.identify(documents(spark, [(1, "ka")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir)
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = predictions_df.filter("held_out").join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
