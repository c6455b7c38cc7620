"""Detect PII by bootstrapping from rule-based matches, in plain Spark SQL.

Fixed rules find *seeds*: e-mail addresses, IP addresses, card numbers and phone numbers. Their
surrounding tokens become context *patterns*. Patterns and the values they match form a bipartite
graph that is scored iteratively: a pattern is scored from its values, and a value takes the score of
its best pattern. High-confidence patterns thus find identifiers that no rule covers, such as account
names or record numbers, which in turn support further patterns. Based on Brin (1998), and
Agichtein and Gravano, "Snowball" (2000).

The text is scanned once. Later steps use only the mentions table, and no rows are collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    document_join_condition,
)
from labtrail.operators.joins import lookup
from labtrail.workspace import MaterializedStage

LEARNED = "learned"

# One regex per PII kind. Possessive quantifiers and anchored starts keep matching time linear and
# stack depth bounded on any input. The last entry matches the candidates for learned identifiers.
PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    LEARNED: r"(?<![\w@])(?<![\w@][./-])(?=[A-Za-z_]*+(?:[./-][A-Za-z_]++)*+[./-]?[0-9@])[\w@]++(?:[./-][\w@]++)*+",
}
PII_KINDS = tuple(PII_REGEXES)

_CONTEXT_CHARS = 48
_CONTEXT_TOKEN = r"\p{L}+|[^\s\p{L}\p{N}]"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for pattern bootstrapping.

    A pattern is accepted if it matches at least ``min_support`` distinct known identifiers, and the
    mean score of all its distinct values, smoothed with one extra zero score, reaches
    ``min_confidence``. An identifier must contain a digit or an ``@`` and be at least ``min_chars`` long.
    Each iteration moves one hop further from the seeds; keep ``rounds`` low to limit semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    min_chars: int = 6
    rounds: int = 3


def find_spans(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``text_hash``, ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points; ``byte_start`` and ``byte_end`` are UTF-8 byte offsets. Matches are
    leftmost and non-overlapping within a kind. A match that fails validation is dropped without
    retrying its substrings. ``learned`` spans never overlap other spans.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows count once, and
    rows with a null or shared ``doc_id`` are distinguished by text. Without seeds, nothing is learned.
    """
    mentions = MaterializedStage(_extract_mentions(docs, bootstrap), "mentions")
    learned = _learn_identifiers(mentions.rows, bootstrap)
    learned_mentions = lookup(
        mentions.rows.filter("seed IS NULL"), learned.rows, ["value"], "left_semi"
    )
    pii_mentions = mentions.rows.filter("seed").unionByName(learned_mentions)
    spans = MaterializedStage(
        pii_mentions.select(
            *DOCUMENT_KEY, "kind", "start", "end", "byte_start", "byte_end"
        ),
        "spans",
    )
    mentions.discard()
    learned.discard()
    return spans.rows


def spans_by_document(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per input row: ``doc_id`` and its ``spans``, sorted in `PII_KINDS` order and then by start."""
    rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(rank, "kind", "start", "end"))
    ).alias("spans")
    doc_spans = find_spans(docs, bootstrap).groupBy(*DOCUMENT_KEY).agg(sorted_spans)
    return lookup(
        select_keyed_text(docs).select(*DOCUMENT_KEY),
        doc_spans,
        DOCUMENT_KEY,
        "left",
        nulls_match=True,
    ).selectExpr(
        "doc_id",
        "nvl(transform(spans, s -> struct(s.kind AS kind, s.start AS start, s.end AS end)), array()) AS spans",
    )


def redact(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and take the first span's tag. Null texts and texts without spans are unchanged.
    """
    preceding_window = "PARTITION BY doc_id, text_hash ORDER BY byte_start, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    span_starts_sql = "collect_list(struct(kept_from, byte_start, kind)) FILTER (WHERE byte_start >= kept_from)"
    redactions = (
        find_spans(docs, bootstrap)
        .selectExpr(
            "*", f"nvl(max(byte_end) OVER ({preceding_window}), 0) AS kept_from"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(f"sort_array({span_starts_sql}) AS cuts"),
            F.expr("max(byte_end) AS tail"),
        )
    )
    text_bytes = docs["text"].cast("binary")

    def build_tagged_segment(redaction: Column) -> Column:
        prefix = F.substring(
            text_bytes,
            redaction["kept_from"] + 1,
            redaction["byte_start"] - redaction["kept_from"],
        )
        return F.concat(
            prefix.cast("string"), F.lit("["), F.upper(redaction["kind"]), F.lit("]")
        )

    tail = F.substr(text_bytes, redactions["tail"] + 1).cast("string")
    redacted = F.concat(
        F.array_join(F.transform(redactions["cuts"], build_tagged_segment), ""), tail
    )
    row = F.struct(docs["*"]).withField("text", F.coalesce(redacted, docs["text"]))
    return (
        docs.join(redactions, document_join_condition(docs, redactions), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_regex_matches(docs: DataFrame) -> DataFrame:
    """Return every PII regex match, with the length of the preceding gap and the context on both sides."""
    matches_by_kind = (
        F.when(
            F.col("text").rlike(regex),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all("text", F.lit(regex), 0).alias("found"),
                F.split("text", regex).alias("gaps"),
            ),
        )
        for kind, regex in PII_REGEXES.items()
    )
    return (
        select_keyed_text(docs)
        .filter(F.col("text").rlike("[0-9@]"))
        .select(*DOCUMENT_KEY, F.inline(F.array(*matches_by_kind)))
        .selectExpr(
            *DOCUMENT_KEY, "kind", "gaps", "posexplode(found) AS (ordinal, value)"
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "kind",
            "ordinal",
            "value",
            "length(gaps[ordinal]) AS gap_chars",
            "octet_length(gaps[ordinal]) AS gap_bytes",
            f"right(gaps[ordinal], {_CONTEXT_CHARS}) AS before",
            f"left(gaps[ordinal + 1], {_CONTEXT_CHARS}) AS after",
        )
    )


def _extract_mentions(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return regex matches with their offsets and context ``patterns``.

    ``seed`` is true for validated PII, false for a match that failed validation, and null for a
    candidate that can only be classified by its context patterns.
    """
    running_window = "PARTITION BY doc_id, text_hash, kind ORDER BY ordinal"
    matches = (
        _find_regex_matches(docs)
        .repartition(*DOCUMENT_KEY)
        .distinct()
        .selectExpr(
            "*",
            f"sum(gap_chars + length(value)) OVER ({running_window}) AS end",
            f"sum(gap_bytes + octet_length(value)) OVER ({running_window}) AS byte_end",
            "regexp_replace(value, '[^0-9]', '') AS digits",
        )
        .filter(
            f"""CASE kind WHEN 'card' THEN length(digits) BETWEEN 13 AND 19
                          WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
                          WHEN '{LEARNED}' THEN length(value) >= {bootstrap.min_chars} ELSE true END"""
        )
        .selectExpr(
            "*",
            "end - length(value) AS start",
            "byte_end - octet_length(value) AS byte_start",
        )
        .withColumn("seed", _is_valid_match())
    )
    start_window = "PARTITION BY doc_id, text_hash ORDER BY start"
    overlaps_rule_match = f"""max(IF(seed IS NULL, 0, end)) OVER ({start_window}) > start
        OR min(IF(seed IS NULL, NULL, start)) OVER ({start_window} DESC) < end"""
    return (
        matches.selectExpr("*", f"{overlaps_rule_match} AS is_judged")
        .filter("seed IS NOT NULL OR is_judged IS NOT TRUE")
        .select(
            *DOCUMENT_KEY,
            "kind",
            "start",
            "end",
            "byte_start",
            "byte_end",
            "value",
            "seed",
            _context_patterns().alias("patterns"),
        )
    )


def _is_valid_match() -> Column:
    # Luhn checksum: double every second digit from the right, then sum the resulting digits.
    luhn_sum = """aggregate(
        transform(split(reverse(digits), ''),
                  (digit, i) -> int(IF(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))),
        0, (total, term) -> total + term)"""
    return F.expr(
        f"""CASE kind WHEN 'ip' THEN forall(split(value, '[.]'), part -> nvl(try_cast(part AS int), 256) <= 255)
                      WHEN 'card' THEN {luhn_sum} % 10 = 0
                      WHEN '{LEARNED}' THEN NULL ELSE true END"""
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns, where the tokens exist: the two before it, and one on each side."""
    before, after = (
        F.regexp_extract_all(F.lower(side), F.lit(_CONTEXT_TOKEN), 0)
        for side in ("before", "after")
    )
    last, second_last = (F.try_element_at(before, F.lit(index)) for index in (-1, -2))
    prefix_pattern = F.concat(second_last, F.lit(" "), last, F.lit(" <>"))
    return F.array_compact(
        F.array(prefix_pattern, F.concat(last, F.lit(" <> "), F.get(after, 0)))
    )


def _learn_identifiers(
    mentions: DataFrame, bootstrap: BootstrapConfig
) -> MaterializedStage:
    """Return each candidate ``value`` matched by an accepted pattern, with its best pattern's ``score``."""
    graph = MaterializedStage(
        mentions.selectExpr("explode(patterns) AS pattern", "value", "seed").distinct(),
        "patterns",
    )
    edges = graph.rows
    size_metric = F.expr("count(*) AS size")
    learned = MaterializedStage(
        edges.filter("false").selectExpr("value", "0D AS score"), "learned", size_metric
    )
    for _ in range(bootstrap.rounds):
        accepted_patterns = (
            lookup(edges, learned.rows, ["value"], "left")
            .selectExpr("pattern", "coalesce(double(seed), score, 0) AS score")
            .groupBy("pattern")
            .agg(
                F.expr("count_if(score > 0) AS support"),
                F.expr("round(sum(score) / (count(*) + 1), 9) AS score"),
            )
            .filter(
                f"support >= {bootstrap.min_support} AND score >= {bootstrap.min_confidence}"
            )
        )
        matches = lookup(edges.filter("seed IS NULL"), accepted_patterns, ["pattern"])
        previous = learned
        learned = MaterializedStage(
            matches.groupBy("value").agg(F.max("score").alias("score")),
            "learned",
            size_metric,
        )
        previous.discard()
        if learned.measures["size"] == previous.measures["size"]:
            break
    graph.discard()
    return learned
