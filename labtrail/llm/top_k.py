"""Exact top-k inner-product search using histogram selection.

Queries and candidates are hash-partitioned into blocks. Each pair of blocks is a tile, which one
task scores with a matrix multiplication. The score matrix is never shuffled. Instead, each pass sums
the tiles' histograms and narrows every query's score range to the bin containing its k-th highest
score. Once that bin is a single value, a final pass returns the scores at or above this threshold.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.llm.arrays import flatten_lists
from labtrail.workspace import MaterializedStage

#: The number of vector components per block, and of scores that a task holds in memory at once.
BLOCK_VALUES = 1 << 19

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_MAX_NORM = 2e9
_QUERY_KEY = ["query_id", "query_hash"]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    Drops embeddings that are null or contain a null, a NaN or a value that would overflow a long.
    """
    return embeddings.filter(
        f"forall(embedding, x -> abs({scale} * double(x)) < 9e18)"
    ).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded, and ties go to the smaller id. Shorter vectors are zero-padded.

    A row is ignored if its id, its vector or a component is null, or if its norm exceeds 2e9, since
    scores could then overflow. Queries are deduplicated; duplicate candidates are ranked separately.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    metrics = [
        F.expr(expr)
        for expr in (
            "count(*) AS rows",
            "max(size(vector)) AS width",
            "max(norm) AS norm",
        )
    ]
    candidate_stage = MaterializedStage(
        _prune_duplicate_candidates(_filter_valid_vectors(candidates), k),
        "vectors",
        *metrics,
    )
    valid_queries = _filter_valid_vectors(queries).selectExpr(
        "vec_id AS query_id", "xxhash64(vector) AS query_hash", "vector", "norm"
    )
    query_stage = MaterializedStage(valid_queries.distinct(), "ranges", *metrics)
    tiles = _Tiles(query_stage, candidate_stage, block_values)

    # Invariant: each query's k-th score lies in [low, low + 2 ** range_bits).
    range_bits = tiles.score_bits + 1
    score_ranges = query_stage.rows.withColumn(
        "low", F.lit(-(1 << tiles.score_bits)).cast("long")
    )
    while range_bits:
        range_bits = max(0, range_bits - _BIN_BITS)
        previous_stage = query_stage
        query_stage = MaterializedStage(
            _narrow_score_ranges(tiles, score_ranges, k, range_bits), "ranges"
        )
        previous_stage.discard()
        score_ranges = query_stage.rows

    rank_expr = "row_number() OVER (PARTITION BY query_id, query_hash ORDER BY score DESC, vec_id) AS rank"
    return (
        tiles.reaching(score_ranges, k)
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector", norm_expr
    )
    return typed_vectors.filter(f"vec_id IS NOT NULL AND norm <= {_MAX_NORM}")


def _prune_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Drop candidates with duplicate vectors that cannot be in the top k of any query.

    Equal vectors tie, so only their k smallest ids can qualify, plus one in case the query is among them.
    No row can appear more than k times. A large group of duplicates therefore adds only a few rows to the search.
    """
    candidate_counts = candidates.groupBy("vec_id", "vector", "norm").agg(
        F.expr("count(*) AS copies")
    )
    rank_expr = "row_number() OVER (PARTITION BY xxhash64(vector), vector ORDER BY vec_id) AS place"
    return (
        candidate_counts.selectExpr("*", rank_expr)
        .filter(f"place <= {k + 1}")
        .selectExpr(
            "vec_id",
            "vector",
            "norm",
            f"explode(sequence(1, least(copies, {k}))) AS copy",
        )
        .drop("copy")
    )


def _narrow_score_ranges(
    tiles: "_Tiles", score_ranges: DataFrame, k: int, bin_bits: int
) -> DataFrame:
    """Raise ``low`` to the lowest bin of width ``2 ** bin_bits`` that has fewer than k scores above it."""
    count_above_expr = "sum(count) OVER (PARTITION BY query_id, query_hash ORDER BY bin DESC) - count AS above"
    selected_bins = (
        tiles.histograms(score_ranges, k, bin_bits)
        .groupBy(*_QUERY_KEY, "bin")
        .agg(F.sum("count").alias("count"))
        .selectExpr("*", count_above_expr)
        .filter(f"above < {k}")
        .groupBy(*_QUERY_KEY)
        .agg(F.min("bin").alias("bin"))
    )
    return score_ranges.join(selected_bins, _QUERY_KEY).selectExpr(
        *_QUERY_KEY, "vector", f"low + shiftleft(bin, {bin_bits}) AS low"
    )


class _Tiles:
    """The Cartesian product of query blocks and candidate blocks."""

    def __init__(
        self,
        queries: MaterializedStage,
        candidates: MaterializedStage,
        block_values: int,
    ):
        input_metrics = (queries.measures, candidates.measures)
        self._candidates = candidates.rows.select("vec_id", "vector")
        self._width = max(metrics["width"] or 1 for metrics in input_metrics)
        self._query_blocks, self._blocks = (
            metrics["rows"] * self._width // block_values + 1
            for metrics in input_metrics
        )
        # Scores are bounded by the product of the norms. The 1.001 factor allows for rounding error.
        self.score_bits = int(
            (input_metrics[0]["norm"] or 0) * (input_metrics[1]["norm"] or 0) * 1.001
            + 1
        ).bit_length()

    def histograms(self, score_ranges: DataFrame, k: int, bin_bits: int) -> DataFrame:
        """Return the ``count`` of each ``bin`` from ``low`` up, per tile and query, with an overflow bin for higher scores.

        Each tile omits the bins below its local top k, since they cannot contain the global k-th score.
        """

        def count_bins(
            relative_scores: np.ndarray,
            _lower_bounds: np.ndarray,
            _candidate_ids: np.ndarray,
        ) -> tuple[np.ndarray, dict]:
            bin_indices = (
                np.clip(relative_scores >> bin_bits, -1, _BINS)
                + 1
                + np.arange(len(relative_scores))[:, None] * (_BINS + 2)
            )
            counts = np.bincount(
                bin_indices.ravel(), minlength=len(relative_scores) * (_BINS + 2)
            ).reshape(-1, _BINS + 2)[:, 1:]
            counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            rows, bins = np.nonzero((counts > 0) & (counts_above < k))
            return rows, {"bin": bins, "count": counts[rows, bins]}

        return self._scored(score_ranges, count_bins, ("bin", "count"))

    def reaching(self, score_ranges: DataFrame, k: int) -> DataFrame:
        """Return the candidates scoring above each query's ``low``, plus each tile's k smallest ids tied at ``low``."""

        def select_candidates(
            relative_scores: np.ndarray,
            lower_bounds: np.ndarray,
            candidate_ids: np.ndarray,
        ) -> tuple[np.ndarray, dict]:
            is_tie = relative_scores == 0
            rows, columns = np.nonzero(
                (relative_scores > 0) | is_tie & (is_tie.cumsum(axis=1) <= k)
            )
            return rows, {
                "vec_id": candidate_ids[columns],
                "score": relative_scores[rows, columns] + lower_bounds[rows],
            }

        return self._scored(score_ranges, select_candidates, ("vec_id", "score"))

    def _scored(
        self,
        score_ranges: DataFrame,
        summarize: Callable,
        summary_columns: tuple[str, str],
    ) -> DataFrame:
        """Apply ``summarize`` to batches of scores minus ``low``. Rows are queries; columns are candidates sorted by id."""
        output_columns = (*_QUERY_KEY, *summary_columns)
        n_dims = self._width
        # Matrix multiplication is much faster with doubles than with longs, and is exact up to 53 bits.
        dtype = np.float64 if self.score_bits <= 53 else np.int64

        def summarize_batches(
            queries: pa.Table, candidates: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            candidate_ids = candidates["vec_id"].to_numpy()
            candidate_matrix = _to_matrix(candidates["vector"], n_dims, dtype)
            for batch in queries.to_batches(
                BLOCK_VALUES // max(len(candidate_ids), _BINS) + 1
            ):
                lower_bounds = batch["low"].to_numpy()
                relative_scores = (
                    _to_matrix(batch["vector"], n_dims, dtype) @ candidate_matrix.T
                ).astype(np.int64) - lower_bounds[:, None]
                relative_scores[
                    batch["query_id"].to_numpy()[:, None] == candidate_ids
                ] = -1
                rows, summary = summarize(relative_scores, lower_bounds, candidate_ids)
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in _QUERY_KEY} | summary
                )

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            schema = pa.schema([(name, pa.int64()) for name in output_columns])
            return pa.Table.from_batches(
                summarize_batches(queries, candidates.sort_by("vec_id")), schema
            )

        queries = score_ranges.selectExpr(
            "*",
            f"pmod(xxhash64(query_id, query_hash), {self._query_blocks}) AS query_block",
            f"explode(sequence(0L, {self._blocks - 1})) AS block",
        )
        candidates = self._candidates.selectExpr(
            "*",
            f"explode(sequence(0L, {self._query_blocks - 1})) AS query_block",
            f"pmod(xxhash64(vec_id, vector), {self._blocks}) AS block",
        )
        tiles = queries.groupBy("query_block", "block").cogroup(
            candidates.groupBy("query_block", "block")
        )
        return tiles.applyInArrow(
            score_tile, ", ".join(f"{name} long" for name in output_columns)
        )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int, dtype: type
) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), n_dims), dtype)
    matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    return matrix
