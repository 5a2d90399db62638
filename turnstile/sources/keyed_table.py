"""A Parquet table with one row per key and atomic, crash-safe upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from turnstile.operators.keyed import join_lookup, get_latest_records
from turnstile.sources import files
from turnstile.sources.sinks import OutputFolder

CHANGES_PER_SNAPSHOT = 16
COMMITS, DATA = "commits", "data"


class _CommitManifest(NamedTuple):
    """The data folders of each hash bucket as of a commit."""

    number: int | None
    buckets: list[list[str]]

    def folders(self, bucket_ids: Iterable[int] | None = None) -> list[str]:
        chains = (
            self.buckets
            if bucket_ids is None
            else [self.buckets[bucket] for bucket in bucket_ids]
        )
        return [folder for chain in chains for folder in chain]


@dataclass(frozen=True)
class KeyedTable:
    """A hash-bucketed, merge-on-read table. Each bucket is a snapshot followed by a chain of deltas.

    An upsert writes only its own rows, and compacts buckets with long delta chains into new snapshots.
    A lookup scans only the relevant buckets. If `bucket_by`, a subset of the key, is set, the bucket
    count is the session's shuffle partition count at the first commit; otherwise there is one bucket.

    A commit becomes visible once its manifest is written, so readers see either the old table or the new
    one, and repeating a commit number is a no-op. The last two commits are readable. Folders that neither
    references are removed by the run that wrote them; `unused_folders` lists those left by earlier runs.
    Concurrent writers are not supported.

    For each key, the row with the greatest `version` columns is kept, with ties going to the latest commit.
    Rows that fail the SQL predicate `live` are tombstones. With `tolerate_corruption`, unreadable
    files are treated as empty, which is suitable for a cache.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    live: str = "true"
    tolerate_corruption: bool = False
    bucket_by: Sequence[str] = ()
    _written: list[files.UniqueFolder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def last_commit(self) -> int | None:
        """Return the latest complete commit number, or None if the table has never been written."""
        return self._find().number

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state after commit `as_of`.

        If `matching` is given, the result is semi-joined with it. Unmatched keys
        are filtered out before versions are merged.
        """
        manifest, bucket_ids = self._find(as_of), None
        if (
            matching is not None
            and len(manifest.buckets) > 1
            and set(self.bucket_by) <= set(matching.columns)
        ):
            bucket_ids = [
                row[0]
                for row in matching.select(self._bucket(len(manifest.buckets)))
                .distinct()
                .collect()
            ]
        df = self._scan(manifest.folders(bucket_ids))
        has_deltas = any(len(chain) > 1 for chain in manifest.buckets)
        if matching is None or manifest.number is None:
            latest_df = self._winners(df) if has_deltas else df
        elif not has_deltas:
            latest_df = _semi_join(df, matching)
        elif set(matching.columns) <= set(self.key):
            latest_df = self._winners(_semi_join(df, matching))
        else:
            # A key may match only in an older version, so merge all its versions before the final filter.
            latest_df = _semi_join(
                self._winners(
                    _semi_join(df, _semi_join(df, matching).select(*self.key))
                ),
                matching,
            )
        return latest_df.filter(self.live).drop("_commit")

    def upsert(self, rows: DataFrame, commit: int | None = None) -> None:
        """Insert or update `rows`, which must have unique keys."""
        self._commit(rows, commit, keep_others=True)

    def replace(self, rows: DataFrame, commit: int | None = None) -> None:
        """Overwrite the table with `rows`, which must have unique keys."""
        self._commit(rows, commit, keep_others=False)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders that a retention job can delete while no writer is active."""
        latest = self._find()
        previous = latest if latest.number is None else self._find(latest.number - 1)
        referenced = {
            folder.partition("/")[0] for folder in latest.folders() + previous.folders()
        }
        return [
            f"{self._data}/{name}"
            for name in files.list_names(self.spark, self._data)
            if name not in referenced
        ]

    @property
    def _data(self) -> str:
        return f"{self.path}/{DATA}"

    def _commit(
        self, rows: DataFrame, commit_id: int | None, keep_others: bool
    ) -> None:
        previous = self._find()
        next_commit_id = 0 if previous.number is None else previous.number + 1
        commit_id = next_commit_id if commit_id is None else commit_id
        if commit_id < next_commit_id:
            return
        num_buckets = len(previous.buckets) or (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if self.bucket_by
            else 1
        )
        manifest = _CommitManifest(
            commit_id,
            (keep_others and previous.buckets) or [[] for _ in range(num_buckets)],
        )
        rows = rows.selectExpr(
            *StructType.fromDDL(self.schema).names, f"{commit_id}L AS _commit"
        )
        for bucket, folder in self._write(
            rows, f"{commit_id}-changes", num_buckets
        ).items():
            manifest.buckets[bucket].append(folder)

        if to_compact := [
            bucket
            for bucket, chain in enumerate(manifest.buckets)
            if len(chain) > CHANGES_PER_SNAPSHOT + 1
        ]:
            compacted_df = self._winners(
                self._scan(manifest.folders(to_compact))
            ).filter(self.live)
            snapshots = self._write(compacted_df, f"{commit_id}-snapshot", num_buckets)
            for bucket in to_compact:
                manifest.buckets[bucket] = (
                    [snapshots[bucket]] if bucket in snapshots else []
                )
        OutputFolder(self.spark, self.path).write_json(
            f"{COMMITS}/{commit_id:012d}.json", manifest.buckets
        )

        unused = set(self.unused_folders())
        for folder in [folder for folder in self._written if folder.path in unused]:
            folder.remove()
            self._written.remove(folder)

    def _write(self, rows: DataFrame, label: str, num_buckets: int) -> dict[int, str]:
        folder = files.UniqueFolder(self.spark, self._data, label)
        self._written.append(folder)
        rows = rows.withColumn("bucket", self._bucket(num_buckets))
        (rows.hint("rebalance", "bucket") if num_buckets > 1 else rows).write.parquet(
            folder.path, "append", "bucket"
        )
        partition_dirs = [
            name
            for name in files.list_names(self.spark, folder.path)
            if name.startswith("bucket=")
        ]
        return {
            int(name.removeprefix("bucket=")): f"{folder.name}/{name}"
            for name in partition_dirs
        }

    def _bucket(self, num_buckets: int) -> Column:
        schema = StructType.fromDDL(self.schema)
        bucket_cols = [col(name).cast(schema[name].dataType) for name in self.bucket_by]
        return pmod(xxhash64(*bucket_cols), lit(num_buckets)) if bucket_cols else lit(0)

    def _find(self, as_of: int | None = None) -> _CommitManifest:
        """Return the latest fully written manifest at or before commit `as_of`."""
        for name in reversed(files.list_names(self.spark, f"{self.path}/{COMMITS}")):
            commit_id = int(name.removesuffix(".json"))
            if as_of is None or commit_id <= as_of:
                if buckets := OutputFolder(self.spark, self.path).read_json(
                    f"{COMMITS}/{name}"
                ):
                    return _CommitManifest(commit_id, buckets)
        return _CommitManifest(None, [])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _commit bigint")
        reader = reader.options(
            ignoreCorruptFiles=self.tolerate_corruption, recursiveFileLookup=True
        )
        return reader.parquet(*(f"{self._data}/{name}" for name in folders))

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.key, [*map(expr, self.version), "_commit"])


def _semi_join(rows: DataFrame, matching: DataFrame) -> DataFrame:
    return join_lookup(
        rows, matching.distinct(), matching.columns, "left_semi"
    ).selectExpr(*rows.columns)
