import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtrail.llm import queries
from labtrail.llm.sentence_dedup import remove_repeated_sentences, split_sentences
from tests.llm.corpus import (
    collect_multiset,
    documents,
    generate_text,
    load_sample_documents,
)


def iter_spans(sentences: list[str]):
    for start in range(len(sentences)):
        for length, min_chars in ((1, 150), (2, 150), (3, 40)):
            span = tuple(
                sentence.strip() for sentence in sentences[start : start + length]
            )
            if len(span) == length and len("".join(span)) >= min_chars:
                yield start, span
        for end in range(start + 4, len(sentences) + 1):
            span = tuple(sentence.strip() for sentence in sentences[start:end])
            if len("".join(span[1:-1])) >= 80:
                break
            if len("".join(span)) >= 40:
                yield start, span


def iter_passages(sentences: list[str]):
    """Yield (word indices, text) for each 50-word window whose interior sentences form no span."""
    words = [
        (i, word) for i, sentence in enumerate(sentences) for word in sentence.split()
    ]
    for start in range(len(words) - 49):
        if not any(iter_spans(sentences[words[start][0] + 1 : words[start + 49][0]])):
            yield range(start, start + 50), " ".join(
                word for _, word in words[start : start + 50]
            )


def brute_force(rows: list[tuple]) -> Counter:
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        sentences = split_sentences(text or "")
        for _, span in (*iter_spans(sentences), *iter_passages(sentences)):
            first_doc_ids.setdefault(span, doc_id)
    results = Counter()
    for doc_id, text in rows:
        sentences, seen, removed_indices = split_sentences(text or ""), set(), set()
        for start, span in iter_spans(sentences) if doc_id is not None else ():
            if span in seen or first_doc_ids[span] < doc_id:
                removed_indices.update(range(start, start + len(span)))
            seen.add(span)
        word_to_sentence, duplicate_word_indices = [
            i for i, sentence in enumerate(sentences) for _ in sentence.split()
        ], set()
        for word_indices, passage in (
            iter_passages(sentences) if doc_id is not None else ()
        ):
            if passage in seen or first_doc_ids[passage] < doc_id:
                duplicate_word_indices.update(word_indices)
            seen.add(passage)
        removed_indices |= set(word_to_sentence) - {
            i
            for word_index, i in enumerate(word_to_sentence)
            if word_index not in duplicate_word_indices
        }
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        results[
            doc_id,
            text and deduped_text,
            len(sentences),
            len(removed_indices),
            len(text or "") - len(deduped_text),
        ] += 1
    return results


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = "The first sentence is here. A second one follows! Is this the third? "
    rows = [
        (7, f"Before it.\n{passage}After it."),
        (3, passage),
        (9, "A second one follows! Is this the third?"),
    ]
    assert {
        row.doc_id: row.text
        for row in remove_repeated_sentences(documents(spark, rows)).collect()
    } == {
        3: passage,
        7: "Before it.\nAfter it.",
        9: rows[2][1],
    }


def deduplicate_texts(spark, texts: list[str]) -> list[str]:
    return [
        row.text
        for row in sorted(
            remove_repeated_sentences(documents(spark, enumerate(texts))).collect()
        )
    ]


def test_fully_removes_duplicate_blocks_of_short_lines(spark):
    lines = "".join(f"Item {i}\n" for i in range(30))
    short_tail = (
        "This one sentence is longer than forty characters.\nTea\nJam\nEgg\nRye"
    )
    texts = [
        lines,
        lines,
        f"Before it.\n{lines}After it.",
        short_tail,
        short_tail,
        "Item 1\nItem 2\nItem 3\nItem 4",
    ]
    assert deduplicate_texts(spark, texts) == [
        lines,
        "",
        "Before it.\nAfter it.",
        short_tail,
        "",
        texts[-1],
    ]


def test_removes_all_duplicate_sequences_of_short_lines(spark):
    rng = random.Random(7)
    docs = [
        rng.choices(["a", "bb", "c" * 6, "d" * 15, "e" * 38], [4, 4, 3, 2, 1], k=25)
        for _ in range(150)
    ]
    seen, expected = set(), []
    for lines in docs:
        removed_indices = set()
        for start, end in combinations(range(len(lines) + 1), 2):
            span = tuple(lines[start:end])
            if span in seen and len(span) >= 3 and len("".join(span)) >= 40:
                removed_indices.update(range(start, end))
            seen.add(span)
        expected.append(
            "".join(
                f"{line}\n" for i, line in enumerate(lines) if i not in removed_indices
            )
        )
    assert (
        deduplicate_texts(spark, ["\n".join(lines) + "\n" for lines in docs])
        == expected
    )


def make_numbered_words(prefix: str, n_words: int) -> str:
    return "".join(f"{prefix}{i} " for i in range(n_words))


@pytest.mark.parametrize("inner", ["No. ", "It is short. So is this.\n"])
def test_removes_short_sentences_only_within_fifty_word_matches(spark, inner):
    texts, expected = [], []
    for n_shared in (49, 50, 51):
        n_context = n_shared - len(inner.split())
        for n_before in range(1, n_context + 1):
            before = make_numbered_words(f"a{len(texts)}_", n_before).rstrip() + ". "
            after = make_numbered_words(f"b{len(texts)}_", n_context - n_before)
            texts += [
                f"First {before}{inner}{after}here.",
                f"Second {before}{inner}{after}there.",
            ]
            expected += [
                texts[-2],
                texts[-1] if n_shared < 50 else f"Second {before}{after}there.",
            ]
    assert deduplicate_texts(spark, texts) == expected


def test_removes_only_complete_sentences_from_duplicate_passages(spark):
    rng = random.Random(8)
    texts, expected = [], []
    for i in range(200):
        source = generate_text(rng, 120)
        start = rng.randrange(60)
        passage = "".join(re.findall(r"\S+\s*", source)[start : start + 51])
        sentences = split_sentences(f"Head{i} {passage}tail{i}")
        texts += [source, "".join(sentences)]
        expected += [source, "".join(sentences[:1] + sentences[1:][-1:])]
    assert deduplicate_texts(spark, texts) == expected


def test_removes_duplicate_sentence_of_many_short_words(spark):
    digits = " ".join(str(7**70))
    assert deduplicate_texts(spark, [digits, digits]) == [digits, ""]


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 20_000}], ids=["defaults", "many_blocks"]
)
def test_matches_brute_force(spark, options):
    rng = random.Random(6)
    passages = [generate_text(rng, rng.randint(5, 70)) for _ in range(30)] + [
        "word " * 60
    ]
    long_text = generate_text(rng, 50_000)
    texts = [
        ". ".join([generate_text(rng, 9), *rng.choices(passages, k=3)])
        for _ in range(300)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                long_text,
                "Yes. No. Yes.",
                "Yes. No. Yes.",
                "",
                " \n",
                None,
            ],
            -3,
        )
    )
    rows += [rows[0], rows[9], (4, passages[0]), (None, texts[0]), (None, None)]
    assert collect_multiset(
        remove_repeated_sentences(documents(spark, rows), **options)
    ) == brute_force(rows)


def test_query_matches_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert collect_multiset(
        queries.repeated_sentences(spark, str(data_dir))
    ) == brute_force(load_sample_documents(data_dir))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "")]])
def test_tables_without_text(spark, rows):
    assert collect_multiset(
        remove_repeated_sentences(documents(spark, rows))
    ) == brute_force(rows)


def test_splits_at_sentence_boundaries():
    expected = ['He said "go." ', "Pi is 3.14...  ", "No end\n\n", "好。", "Rest"]
    assert split_sentences("".join(expected)) == expected


@settings(deadline=None, database=None)
@given(st.text('a .!?"\n。)'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text
    assert all(split_sentences(text))
