"""Parquet tables with exactly-once updates from batch loads and streams.

Plain Parquet has no MERGE, and rewriting a table on every load does not scale. Each change is
therefore written as a separate part and committed under the label of its load or batch, so
replays are detected and skipped. Parts are merged on read with a single aggregation, and small
parts are compacted periodically.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labtrail.operators import copies, sieves
from labtrail.operators.joins import null_safe_semi_join
from labtrail.packing import write_compacted
from labtrail.sinks.commits import CommitLog

MAX_PARTS = 16


class AppendTable:
    """An append-only table. ``sort_by`` sets the row order within each file."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_by: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
    ):
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self._sort_by = sort_by
        self._max_parts = max_parts

    def exists(self) -> bool:
        return self.note("schema") is not None

    def has(self, label: str) -> bool:
        """Return whether a change with this label has already been committed."""
        return self.commits.has(label)

    def note(self, name: str) -> object:
        """Return a metadata value from the latest commit, or None if it is not set."""
        return self.commits.latest().notes.get(name)

    def append(
        self, df: DataFrame, label: str, metadata: Mapping[str, object] | None = None
    ) -> None:
        """Append ``df`` unless a change with this label has already been committed."""
        if self.has(label):
            return
        base_commit = self.commits.latest()
        if base_commit.parts and _get_column_types(df.schema) != _get_column_types(
            StructType.fromJson(base_commit.notes["schema"])
        ):
            raise ValueError(
                f"the rows of {label} do not have the columns of {self.commits.location.path}"
            )
        metadata = {
            **base_commit.notes,
            **(metadata or {}),
            "schema": df.schema.jsonValue(),
        }
        self.commits.commit(
            base_commit, [*base_commit.parts, self._write(df)], label, metadata
        )
        if len(base_commit.parts) >= self._max_parts:
            self.compact(self._small_parts())

    def stored(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the rows as written, including those superseded by later changes."""
        latest_commit = self.commits.latest()
        if not latest_commit.parts:
            raise FileNotFoundError(
                f"nothing has been written to {self.commits.location.path}"
            )
        part_paths = [
            self.commits.folder(part) for part in parts or latest_commit.parts
        ]
        return self.spark.read.schema(
            StructType.fromJson(latest_commit.notes["schema"])
        ).parquet(*part_paths)

    def read(self) -> DataFrame:
        return self.stored()

    def compact(self, num_parts: int | None = None) -> None:
        """Compact the latest ``num_parts`` parts (all by default) into one without changing the table's contents."""
        base_commit = self.commits.latest()
        num_retained = len(base_commit.parts) - (num_parts or len(base_commit.parts))
        resolved_df = self._resolve(self.stored(base_commit.parts[num_retained:]))
        compacted_part = self._write(
            resolved_df if num_retained else self._without_deletions(resolved_df)
        )
        self.commits.commit(
            base_commit,
            [*base_commit.parts[:num_retained], compacted_part],
            "_compaction",
            base_commit.notes,
        )

    def _small_parts(self) -> int:
        """Return how many recent parts to compact, stopping before one larger than all newer parts combined."""
        sizes = [
            (self.commits.location / part).size()
            for part in reversed(self.commits.latest().parts)
        ]
        return next(
            (
                count
                for count in range(2, len(sizes))
                if sizes[count] > sum(sizes[:count])
            ),
            len(sizes),
        )

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        """Merge the rows of consecutive parts into their net result."""
        return stored_df

    def _without_deletions(self, resolved_df: DataFrame) -> DataFrame:
        """Drop tombstones, which exist only to override rows in older parts."""
        return resolved_df

    def _write(self, df: DataFrame) -> str:
        sorted_df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        part = self.commits.new_part()
        write_compacted(sorted_df, self.commits.folder(part))
        return part


class BucketedTable(AppendTable):
    """A table clustered by ``bucket``, a numeric column with bounded cardinality.

    Parquet statistics and page indexes let reads that filter on ``bucket`` skip the other buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, sort_by: Sequence[str] = (), **options
    ):
        super().__init__(spark, path, ["bucket", *sort_by], **options)

    def _write(self, df: DataFrame) -> str:
        return super()._write(df.hint("rebalance", "bucket"))


def in_buckets(buckets: Iterable[int]) -> Column:
    buckets_sql = ", ".join(map(str, sorted(buckets)))
    return F.expr(f"bucket IN ({buckets_sql})" if buckets_sql else "false")


class CountedTable(BucketedTable):
    """A table with no key. Each row is appended with a ``copies`` count, which is negative for retractions."""

    def read(self) -> DataFrame:
        """Read the table, netting counts in buckets with retractions. Single-copy rows elsewhere skip the shuffle."""
        stored_df = self.stored()
        in_retraction_bucket = in_buckets(
            row.bucket
            for row in stored_df.filter("copies < 0")
            .select("bucket")
            .distinct()
            .collect()
        )
        needs_aggregation = in_retraction_bucket | (F.col("copies") > 1)
        resolved_df = copies.expand_duplicates(
            self._resolve(stored_df.filter(needs_aggregation))
        ).drop("copy_no")
        return (
            stored_df.filter(~needs_aggregation).drop("copies").unionByName(resolved_df)
        )

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        return copies.compute_net_changes(stored_df, "copies")


class KeyedTable(AppendTable):
    """A table with at most one row per key and last-write-wins semantics. Null is a valid key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], **options):
        super().__init__(spark, path, **options)
        self.keys = list(keys)

    def upsert(
        self,
        df: DataFrame,
        label: str,
        delete_if: str | None = None,
        metadata: Mapping[str, object] | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Delete keys whose ``delete_if`` column is true."""
        data_cols = [name for name in df.columns if name != delete_if]
        version = self.commits.latest().number + 1
        versioned_df = df.selectExpr(
            *data_cols,
            f"{version}L AS _version",
            f"{delete_if or 'false'} IS TRUE AS _deleted",
        )
        self.append(versioned_df, label, metadata)

    def merge(
        self,
        df: DataFrame,
        aggregates: Sequence[Column],
        label: str,
        among: Column | None = None,
    ) -> None:
        """Merge ``df`` into the table, inserting new keys and updating existing ones.

        ``aggregates`` reduce each key's incoming rows and stored row to a single row. ``among`` is a
        key predicate that every row in ``df`` must satisfy; it avoids a full table scan.
        """
        if self.has(label):
            return
        if self.exists():
            # Join on the key hash to keep the join rows small. A collision only rewrites a row unchanged.
            key_hash = F.xxhash64(*self.keys).alias("_hash")
            candidates = (
                self.stored() if among is None else self.stored().filter(among)
            ).select("*", key_hash)
            df = df.unionByName(
                self._live(
                    null_safe_semi_join(
                        candidates, df.select(key_hash), ["_hash"]
                    ).drop("_hash")
                )
            )
        self.upsert(df.groupBy(*self.keys).agg(*aggregates), label)

    def read(self) -> DataFrame:
        """Read the table, resolving only keys with multiple versions. For most other rows, only a hash is shuffled."""
        stored_df = self.stored()
        key_hash = F.xxhash64(*self.keys)
        if len(self.commits.latest().parts) == 1:
            return self._live(stored_df)
        duplicate_hashes = (
            stored_df.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
        )
        bloom_filter = sieves.build_bloom_filter(duplicate_hashes, F.col("_hash"))
        single_version_df = self._visible(
            sieves.filter_definite_misses(stored_df, bloom_filter, key_hash)
        )
        return single_version_df.unionByName(
            self._live(sieves.passing(stored_df, bloom_filter, key_hash))
        )

    def matching(
        self, keys_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return rows matching ``keys_df`` on the full key or its subset ``keys``. Only those rows are resolved."""
        return self._live(
            null_safe_semi_join(self.stored(), keys_df, keys or self.keys)
        )

    def _live(self, stored_df: DataFrame) -> DataFrame:
        return self._visible(
            stored_df
            if len(self.commits.latest().parts) == 1
            else self._resolve(stored_df)
        )

    def _visible(self, resolved_df: DataFrame) -> DataFrame:
        return self._without_deletions(resolved_df).drop("_version", "_deleted")

    def _without_deletions(self, resolved_df: DataFrame) -> DataFrame:
        return resolved_df.filter("NOT _deleted")

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        # Keys are unique within a version, so all values come from the same row.
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in stored_df.columns
            if name not in self.keys
        ]
        return (
            stored_df.groupBy(*self.keys).agg(*latest_values).select(*stored_df.columns)
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
