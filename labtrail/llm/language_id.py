"""Language identification with a word-level model that backs off to shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its known n-grams, using the highest order
that has a match. A text's score is the mean over all its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    byte_lengths,
    split_batches,
    mix64,
    get_parent_indices,
    ranges,
    slices,
    split_words,
    find_true_runs,
)
from labtrail.llm.sharing import cache_per_worker
from labtrail.workspace import MaterializedStage

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

#: Feature types in backoff order: whole words, then n-grams of decreasing length.
_WORD_ORDER = 0
_NGRAM_ORDERS = (_WORD_ORDER, 4, 3, 2, 1)
#: A feature missing from a language gets the model's minimum frequency divided by this factor.
_PENALTY = 10
_HASH_BASE = 0x9E3779B97F4A7C15
_NON_WORD_PATTERN = regex.compile(r"(?V1)[^\p{L}\p{M} ]\p{M}*|(?<= )\p{M}+")


@dataclass(frozen=True)
class LanguageModel:
    """Parallel arrays sorted by feature: feature hash, language index and log frequency gain over the penalty."""

    languages: list[str]
    features: np.ndarray
    language_of: np.ndarray
    gains: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        vocab, token_ids, offsets = split_words(texts)
        words = _Words(vocab)
        text_indices = get_parent_indices(offsets)

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            return np.bincount(
                text_indices,
                np.bincount(words.spelling, weights, len(vocab))[token_ids],
                len(texts),
            )

        n_words = sum_per_text(None)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_words = n_words > 0
            means = (
                np.stack(
                    [
                        sum_per_text(gains)[has_words]
                        for gains in self._word_gains(words)
                    ]
                )
                / n_words[has_words]
            )
            predictions[has_words] = np.array(self.languages, object)[
                means.argmax(axis=0)
            ]
            scores[has_words] = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )

    def _word_gains(self, words: "_Words") -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        gains = np.zeros(len(self.languages) * len(words))
        unscored = np.arange(len(words))
        for order in _NGRAM_ORDERS:
            word_indices, features = words.features(unscored, order)
            entry_starts = np.searchsorted(self.features, features)
            known = np.flatnonzero(
                self.features.take(entry_starts, mode="clip") == features
            )
            word_indices = word_indices[known]
            entry_starts = entry_starts[known]
            n_entries = (
                np.searchsorted(self.features, features[known], "right") - entry_starts
            )
            n_known = np.bincount(word_indices, minlength=len(words))
            entries = ranges(entry_starts, n_entries)
            word_indices = np.repeat(word_indices, n_entries)
            flat_indices = self.language_of[entries] * len(words) + word_indices
            gains += np.bincount(
                flat_indices, self.gains[entries] / n_known[word_indices], len(gains)
            )
            unscored = unscored[n_known[unscored] == 0]
        return gains.reshape(len(self.languages), len(words))


def train(
    labelled: DataFrame, texts_per_language: int = 2000, max_features: int = 4_000_000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling at most ``texts_per_language`` distinct texts by hash.

    Features are pruned by their relative frequency within a language, with a threshold that limits
    the model to ``max_features`` in total. Rows with a null label or no letters are ignored, and
    duplicate texts count once.
    """
    valid_df = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    thresholds = _compute_sample_thresholds(valid_df, texts_per_language)
    languages = sorted(thresholds)
    language_index = _lookup_by_language(
        {language: index for index, language in enumerate(languages)}
    ).cast("int")
    sample = valid_df.filter(
        F.xxhash64("text") <= _lookup_by_language(thresholds)
    ).select(language_index.alias("language"), "text")

    partial_counts = sample.distinct().mapInArrow(
        _count_features, "language int, order int, feature long, count long"
    )
    counts = MaterializedStage(
        partial_counts.groupBy("language", "order", "feature").agg(
            F.sum("count").alias("count")
        ),
        "features",
    )
    totals = counts.rows.groupBy("language", "order").agg(F.sum("count").alias("total"))
    min_frequency = max(1, len(languages)) * len(_NGRAM_ORDERS) / max_features
    entries = (
        counts.rows.join(F.broadcast(totals), ["language", "order"])
        .filter(f"count / total >= {min_frequency}")
        .selectExpr(
            "feature",
            "bigint(language) AS language",
            f"ln(count / total / {min_frequency / _PENALTY}) AS gain",
        )
        .toArrow()
        .sort_by([("feature", "ascending"), ("language", "ascending")])
    )
    counts.discard()
    return LanguageModel(
        languages if len(entries) else [],
        *(column.to_numpy() for column in entries.columns),
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, using only the full ``text``.

    The score is the predicted language's softmax over the mean word scores: near 1 for unambiguous
    text, lower for mixed or unknown text. Ties are broken alphabetically. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if the model is empty.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    prediction = _predict_language(docs, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    # A batch holds one score per word and language, so use smaller batches when there are many languages.
    batch_bytes = BATCH_BYTES // (len(model.languages) // 32 + 1)

    @F.arrow_udf("lang_pred string, score double")
    def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slices(byte_lengths(texts), batch_bytes)
            yield pa.concat_arrays(
                [get_model().identify(texts[chunk]) for chunk in chunks]
            )

    return identify_language("text")


def _compute_sample_thresholds(
    valid_df: DataFrame, texts_per_language: int
) -> dict[str, int]:
    """Return the maximum text hash to include in each language's sample.

    A corpus may be heavily skewed towards one language, so avoid ranking all of its hashes. They are
    counted in buckets that double in width, and only the buckets needed for the sample are ranked.
    """
    hashes = MaterializedStage(
        valid_df.selectExpr("lang", "xxhash64(text) AS text_hash").distinct(), "hashes"
    )
    bucket = F.expr(f"floor(log2(text_hash + {2**63}D))")
    histogram = hashes.rows.groupBy("lang", bucket).agg(
        F.expr("max(text_hash) AS text_hash"), F.expr("count(*) AS texts")
    )
    candidates = hashes.rows.filter(
        F.col("text_hash")
        <= _lookup_by_language(_reaching(histogram, texts_per_language))
    )
    thresholds = _reaching(candidates.withColumn("texts", F.lit(1)), texts_per_language)
    hashes.discard()
    return thresholds


def _reaching(counted: DataFrame, n_texts: int) -> dict[str, int]:
    """Return each language's ``text_hash`` where the running sum of ``texts`` reaches ``n_texts``, or else its maximum."""
    cumulative = counted.selectExpr(
        "*", "sum(texts) OVER (PARTITION BY lang ORDER BY text_hash) - texts AS before"
    )
    thresholds = (
        cumulative.filter(f"before < {n_texts}")
        .groupBy("lang")
        .max("text_hash")
        .take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return dict(map(tuple, thresholds))


def _lookup_by_language(values: dict[str, int]) -> Column:
    """Look up each row's ``lang`` in ``values``."""
    index = (
        F.array_position(F.lit(list(values)).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    return F.get(F.lit(list(values.values())).cast("array<long>"), index)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        for language in batch["language"].unique():
            vocab, token_ids, _ = split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            words = _Words(vocab)
            word_counts = np.bincount(token_ids, minlength=len(vocab))[words.spelling]
            for order in _NGRAM_ORDERS:
                word_indices, features = words.features(np.arange(len(words)), order)
                unique_features, feature_indices = np.unique(
                    features, return_inverse=True
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(unique_features)),
                        "order": np.full(len(unique_features), order, np.int32),
                        "feature": unique_features,
                        "count": np.bincount(
                            feature_indices, word_counts[word_indices]
                        ).astype(np.int64),
                    }
                )


class _Words:
    """Words (runs of letters) extracted from a token vocabulary. ``spelling`` maps each word to its token index."""

    def __init__(self, vocab: list[str]):
        cleaned = _NON_WORD_PATTERN.sub(
            lambda match: " " * len(match[0]), f" {' '.join(vocab)} "
        )
        code_points = np.frombuffer(cleaned.encode("utf-32-le"), "<u4")
        self._starts, self._ends = find_true_runs(code_points != ord(" "))
        self.spelling = (
            np.searchsorted(
                lengths_to_offsets([len(token) + 1 for token in vocab]), self._starts
            )
            - 1
        )
        # Polynomial prefix sums give the hash of any substring in constant time.
        self._sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(code_points * _powers(_HASH_BASE, len(code_points))),
            ]
        )
        self._undo = _powers(pow(_HASH_BASE, -1, 1 << 64), len(code_points))

    def __len__(self) -> int:
        return len(self._starts)

    def features(self, chosen: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each feature of one order. Words are space-padded for orders above 1."""
        starts = self._starts[chosen]
        lengths = self._ends[chosen] - self._starts[chosen]
        if order != _WORD_ORDER:
            padding = 1 if order > 1 else 0
            counts = np.maximum(lengths + 2 * padding - order + 1, 0)
            chosen = np.repeat(chosen, counts)
            starts = ranges(starts - padding, counts)
            lengths = order
        hashes = (self._sums[starts + lengths] - self._sums[starts]) * self._undo[
            starts
        ]
        return chosen, (mix64(hashes) + np.uint64(order)).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
