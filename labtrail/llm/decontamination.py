"""Detect benchmark contamination in a corpus using a prefix-filtered set join in plain Spark SQL.

Each benchmark item is split into sliding windows of words, and each window into shingles. A document
that contains a window contains all its shingles, so the prefix filter only needs to join on the
rarest one. Candidates must then pass a positional filter, which checks that the window fits within
the document around the matched shingle, and are verified word by word.

The corpus is scanned twice, to count shingles and to match them, and its text is never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    document_join_condition,
)
from labtrail.workspace import MaterializedStage

#: Benchmarks whose windows exceed this size are matched in partitions of about this size, one broadcast at a time.
MAX_BROADCAST_BYTES = 128 << 20

# Java regex uses a lookup table for listed characters but tests ranges sequentially, which is several times slower.
_SEPARATOR_PATTERN = "[{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    min_percent: int = 5,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` (zero-based positions of matched words),
    the matched ``item_ids``, and ``contaminated`` (true if at least one word and at least ``min_percent``
    percent of the words match). Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII
    characters. An item shorter than ``window_words`` is treated as a single window.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows in either input
    count once; documents with a null or reused ``doc_id`` are distinguished by their text. Items with a
    null id still match but are omitted from ``item_ids``. An empty benchmark matches nothing, and an
    empty corpus produces no rows.
    """
    windows = MaterializedStage(
        _windows(benchmark, window_words, shingle_words),
        "windows",
        F.expr(
            "sum(octet_length(concat_ws('', window)) + 16 * size(window) + 64) AS bytes"
        ),
        F.expr("collect_set(width) AS widths"),
    )
    doc_shingles = _explode_shingles(
        docs, sorted(windows.measures["widths"]) or [shingle_words]
    )
    n_parts = (windows.measures["bytes"] or 0) // broadcast_bytes + 1
    match_stages = [
        MaterializedStage(
            _find_window_matches(
                doc_shingles,
                windows.rows.filter(f"pmod(hash(window, item_id), {n_parts}) = {part}"),
            ),
            "hits",
        )
        for part in range(n_parts)
    ]
    windows.discard()
    return (
        reduce(DataFrame.unionByName, (stage.rows for stage in match_stages))
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(hit_words)))) AS hit_words"
            ),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
            ),
        )
        .selectExpr(
            "*",
            f"size(hit_words) > 0 AND 100L * size(hit_words) >= {min_percent} * n_words AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select(*DOCUMENT_KEY)
    )
    # Materialize the keys so Spark knows their size and can avoid shuffling the corpus when they are small.
    contaminated = MaterializedStage(
        contaminated_keys.hint("rebalance"), "contaminated"
    ).rows
    return docs.join(
        contaminated, document_join_condition(docs, contaminated), "left_anti"
    )


def _words() -> Column:
    text = F.coalesce("text", F.lit(""))
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return F.array_remove(F.split(lowercased, _SEPARATOR_PATTERN), "").alias("words")


def _shingle_hash_sql(words_col: str, start_expr: str, max_width: int) -> str:
    """Build SQL that hashes ``width`` words starting at ``start_expr``. The hash ignores nulls."""
    return f"xxhash64({', '.join(f'IF(width > {i}, get({words_col}, {start_expr} + {i}), NULL)' for i in range(max_width))})"


def _windows(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return the distinct windows of each item, with their ``shingles`` and shingle ``width``."""
    shingles_expr = f"transform(sequence(0, size(window) - width), i -> {_shingle_hash_sql('window', 'i', shingle_words)})"
    return (
        benchmark.select("item_id", _words())
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(1, size(words) - {window_words - 1}))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {window_words}) AS window")
        .distinct()
        .selectExpr("*", f"least(size(window), {shingle_words}) AS width")
        .selectExpr("*", f"{shingles_expr} AS shingles")
    )


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode to one row per word and width, at least one per document. Spark codegen passes ``words`` by reference."""
    return (
        select_keyed_text(docs)
        .select(*DOCUMENT_KEY, _words())
        .selectExpr("*", f"explode(array({', '.join(map(str, widths))})) AS width")
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr(
            *DOCUMENT_KEY,
            "words",
            "place",
            f"{_shingle_hash_sql('words', 'place', widths[-1])} AS shingle",
        )
    )


def _select_rarest_shingles(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window with its least frequent shingle in the corpus and that shingle's ``offset``."""
    window_shingles = windows.selectExpr(
        "item_id", "window", "posexplode(shingles) AS (offset, shingle)"
    )
    distinct_shingles = F.broadcast(window_shingles.select("shingle").distinct())
    frequencies = (
        doc_shingles.join(distinct_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("item_id", "window")
        .agg(F.expr("min(struct(nvl(count, 0), shingle, offset)) AS rarest"))
        .selectExpr("item_id", "window", "rarest.shingle AS prefix", "rarest.offset")
    )


def _find_window_matches(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per document, with the word positions and item ids matched by ``windows``."""
    in_bounds = "place >= offset AND place - offset + size(window) <= size(words)"
    join_condition = f"shingle = prefix AND IF({in_bounds}, slice(words, place - offset + 1, size(window)) = window, false)"
    covered_expr = "IF(window IS NULL, NULL, sequence(place - offset, place - offset + size(window) - 1))"
    return (
        doc_shingles.join(
            F.broadcast(_select_rarest_shingles(doc_shingles, windows)),
            F.expr(join_condition),
            "left",
        )
        .filter("window IS NOT NULL OR nvl(place, 0) = 0")
        .selectExpr(
            *DOCUMENT_KEY,
            "bigint(size(words)) AS n_words",
            f"{covered_expr} AS covered",
            "item_id",
        )
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            F.expr("array_distinct(flatten(collect_set(covered))) AS hit_words"),
            F.expr("collect_set(item_id) AS item_ids"),
        )
    )
