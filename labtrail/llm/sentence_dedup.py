"""Deduplicate passages using a sliding window of sentences.

Each span of consecutive sentences is hashed, and the hashes are joined across the whole corpus.
The first occurrence of a span is kept, and the sentences of all other occurrences are removed.
Spans that are too short to compare on their own are hashed with their surrounding words.
"""

import re
from dataclasses import dataclass
from itertools import chain, compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from labtrail.llm.arrays import as_list, lengths_to_offsets, mix64, get_parent_indices
from labtrail.llm.repeats import BLOCK_BYTES, DocumentBlocks, RepeatedKeys

_CLOSING_PUNCTUATION = "[\"')\\]”’]*+"
_SENTENCE_PATTERN = re.compile(
    rf"(?s)(?=.)\s*+(?:[^.!?。！？\n]++|[.!?]++(?!{_CLOSING_PUNCTUATION}\s))*+[.!?。！？]*+{_CLOSING_PUNCTUATION}\s*+"
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_sentences long, n_removed long, removed_chars long"
)


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that they concatenate to the original.

    A sentence ends at a line break, at ``.``, ``!`` or ``?`` followed by whitespace, or at their CJK forms.
    """
    return _SENTENCE_PATTERN.findall(text)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine which sentence spans are compared.

    A span is ``sentences`` consecutive sentences. One shorter than ``min_chars`` could repeat by chance,
    so it is extended to that length. Every duplicate run that meets both thresholds is covered, however
    short its sentences. Fewer sentences also form a span if they reach ``long_chars``, so that one or two
    long sentences are not missed. Whitespace between sentences is neither counted nor compared.

    Shorter runs are compared with their surrounding words, in a sliding window of ``passage_words``
    words, since a duplicate passage may start and end mid-sentence. Words are split on whitespace and
    sentence boundaries.
    """

    sentences: int = 3
    min_chars: int = 40
    long_chars: int = 150
    passage_words: int = 50

    def stands_alone(
        self, n_sentences: np.ndarray | int, n_chars: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sentence runs that are long enough to compare without surrounding words."""
        return n_chars >= np.where(
            n_sentences >= self.sentences, self.min_chars, self.long_chars
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove sentences in spans that also occur in a document with a smaller id, or earlier in the same document.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_sentences``,
    ``n_removed`` and ``removed_chars``. Spans are compared on the original input, by a 63-bit hash. Only
    whole sentences are removed: a sentence partially covered by a duplicate passage is kept.

    Null and empty texts are preserved. A row with a null id is returned unchanged and does not affect
    other rows. Rows with the same id are not deduplicated against each other. Each text is processed
    in full by one task, regardless of length. An empty table gives an empty result.
    """

    def extract_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        spans = _build_spans(block, _split_block_sentences(block), rule)
        return spans.keys, spans.ids

    blocks = DocumentBlocks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), block_bytes
    )
    return blocks.with_repeats(
        extract_keys,
        63,
        lambda block, repeats: _deduplicate_block(block, repeats, rule),
        _RESULT_SCHEMA,
    )


class _Spans(NamedTuple):
    """``starts``, the exclusive ``ends`` and each sentence's ``words_before`` are word offsets within the block."""

    keys: np.ndarray
    rows: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words_before: np.ndarray


def _split_block_sentences(block: pa.Table) -> list[list[str]]:
    return [split_sentences(text or "") for text in as_list(block["text"])]


def _hash_texts(texts: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, texts)), np.uint64, len(texts)
    )


def _build_spans(block: pa.Table, sentences: list[list[str]], rule: SpanRule) -> _Spans:
    """Build and hash all spans in a block. Identical spans are returned in text order."""
    stripped = list(map(str.strip, chain.from_iterable(sentences)))
    hashes = _hash_texts(stripped)
    char_offsets = lengths_to_offsets(list(map(len, stripped)))
    words = pc.utf8_split_whitespace(pa.array(stripped, pa.large_string()))
    word_offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    sentence_offsets = lengths_to_offsets(list(map(len, sentences)))
    row_indices = get_parent_indices(sentence_offsets)
    has_id = block["doc_id"].is_valid().to_numpy()

    starts = np.flatnonzero(has_id[row_indices])
    span_batches = []
    span_hashes = np.zeros(len(starts), np.uint64)
    for length in count(1):
        ends = starts + length
        span_hashes = mix64(span_hashes + hashes[ends - 1])
        is_long = rule.stands_alone(length, char_offsets[ends] - char_offsets[starts])
        span_batches.append(
            (
                span_hashes[is_long],
                word_offsets[starts[is_long]],
                word_offsets[ends[is_long]],
            )
        )
        # Exclude the first sentence from the character count, so that short sentences ending a passage are covered too.
        is_short = (length < rule.sentences) | (
            char_offsets[ends] - char_offsets[starts + 1] < rule.min_chars
        )
        should_extend = is_short & (ends < sentence_offsets[row_indices[starts] + 1])
        if not should_extend.any():
            break
        starts = starts[should_extend]
        span_hashes = span_hashes[should_extend]

    sentence_indices = get_parent_indices(word_offsets)
    passage_hashes = _hash_word_ngrams(words.flatten(), rule.passage_words)
    first = sentence_indices[: len(passage_hashes)]
    last = sentence_indices[rule.passage_words - 1 :]
    # Skip passages whose interior sentences are already covered by their own spans.
    is_covered = rule.stands_alone(
        last - first - 1, char_offsets[last] - char_offsets[first + 1]
    )
    starts = np.flatnonzero(
        ~is_covered
        & (row_indices[first] == row_indices[last])
        & has_id[row_indices[first]]
    )
    span_batches.append((passage_hashes[starts], starts, starts + rule.passage_words))

    keys, starts, ends = map(np.concatenate, zip(*span_batches, strict=True))
    rows = row_indices[sentence_indices[starts]]
    ids = block["doc_id"].fill_null(0).to_numpy()[rows]
    return _Spans((keys >> 1).astype(np.int64), rows, ids, starts, ends, word_offsets)


def _hash_word_ngrams(words: pa.Array, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` words."""
    encoded = words.dictionary_encode()
    hashes = _hash_texts(as_list(encoded.dictionary))[encoded.indices.to_numpy()]
    ngram_size = 1
    while step := min(ngram_size, size - ngram_size):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        ngram_size = ngram_size + step
    return hashes


def _deduplicate_block(
    block: pa.Table, repeats: RepeatedKeys, rule: SpanRule
) -> pa.Table:
    sentences = _split_block_sentences(block)
    sentence_offsets = lengths_to_offsets(list(map(len, sentences)))
    spans = _build_spans(block, sentences, rule)

    is_first = np.zeros(len(spans.keys), bool)
    is_first[
        np.unique(
            spans.keys.view(np.uint64) ^ mix64(spans.rows.astype(np.uint64)),
            return_index=True,
        )[1]
    ] = True
    matched, positions = repeats.find(spans.keys)
    is_first[matched] &= repeats.first_ids[positions] == spans.ids[matched]
    n_words = spans.words_before[-1]
    start_counts, end_counts = (
        np.bincount(offsets[~is_first], minlength=n_words + 1)
        for offsets in (spans.starts, spans.ends)
    )
    is_new_word = np.cumsum(start_counts - end_counts) == 0
    keep_mask = np.diff(lengths_to_offsets(is_new_word)[spans.words_before]) > 0

    deduped_texts = [
        "".join(
            compress(
                doc_sentences,
                keep_mask[sentence_offsets[row] : sentence_offsets[row + 1]],
            )
        )
        for row, doc_sentences in enumerate(sentences)
    ]
    removed_chars = [
        sum(map(len, doc_sentences)) - len(text)
        for doc_sentences, text in zip(sentences, deduped_texts, strict=True)
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pa.array(
                deduped_texts, pa.string(), mask=block["text"].is_null().to_numpy()
            ),
            "n_sentences": np.diff(sentence_offsets),
            "n_removed": np.diff(lengths_to_offsets(~keep_mask)[sentence_offsets]),
            "removed_chars": pa.array(removed_chars, pa.int64()),
        }
    )
