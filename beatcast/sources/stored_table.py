"""A merge-on-read Parquet table that stores each update in a numbered commit directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from beatcast.sources.files import find_paths
from beatcast.sources.sinks import COMPLETION_MARKER, write_dataset

FULL, CHANGES = "full", "changes"


class Commit(NamedTuple):
    """A completed write: either a full snapshot or a set of changed rows."""

    number: int
    kind: str


@dataclass(frozen=True)
class StoredTable:
    """A table read by merging the latest full snapshot under ``path`` with the changes committed since.

    A commit replaces all rows for the keys it contains, which must be non-null; without a ``key`` it only appends.
    It becomes visible once Spark writes its completion marker and never modifies earlier commits, so an interruption
    loses no data and rewriting the same commit number is idempotent. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    compact_after: int = 16

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the table's active commits, optionally considering only commit numbers below ``before``."""
        markers = find_paths(
            self.spark, f"{self.path}/commit=*/kind=*/{COMPLETION_MARKER}"
        )
        partition_values = (
            [part.partition("=")[2] for part in marker.split("/")[-3:-1]]
            for marker in markers
        )
        completed = sorted(
            Commit(int(number), kind) for number, kind in partition_values
        )
        completed = [
            commit for commit in completed if before is None or commit.number < before
        ]
        snapshot_index = max(
            (index for index, commit in enumerate(completed) if commit.kind == FULL),
            default=0,
        )
        return completed[snapshot_index:]

    def next_commit(self) -> int:
        """Return the number after the last completed commit, or 0 if there is none."""
        return max((commit.number + 1 for commit in self.commits()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. Snapshot rows are shuffled only if they fall within the range of changed keys."""
        commits = self.commits(before)
        if not self.key or len(commits) <= 1 or commits[0].kind != FULL:
            return self._current(self._scan(commits), commits)
        snapshot = self._scan(commits[:1]).drop("commit")
        changes = self._scan(commits[1:])
        in_range = _build_range_filter(changes, self.key[0])
        unchanged = snapshot.where(in_range).join(
            changes.select(*self.key).distinct(), list(self.key), "left_anti"
        )
        return (
            self._current(changes, commits[1:])
            .unionByName(unchanged)
            .unionByName(snapshot.where(~in_range))
        )

    def lookup(self, keys: DataFrame, on: str, before: int | None = None) -> DataFrame:
        """Return the rows whose ``on`` value appears in ``keys``, skipping row groups outside the key range."""
        commits = self.commits(before)
        matches = self._scan(commits)
        if commits:
            matches = matches.where(_build_range_filter(keys, on)).join(
                keys.select(on).distinct(), on, "left_semi"
            )
        return self._current(matches, commits)

    def replace(self, rows: DataFrame, commit_number: int) -> DataFrame:
        """Commit ``rows`` as a full snapshot of the table and return the stored rows."""
        return self._write(rows, Commit(commit_number, FULL))

    def update(self, rows: DataFrame, commit_number: int) -> DataFrame:
        """Upsert ``rows``, or append them if the table has no key, and return the stored rows.

        To keep reads fast, the table is compacted once the upserts since its last snapshot reach both ``compact_after``
        and the number merged into that snapshot. The total compaction cost is therefore about twice that of the last.
        """
        stored = self._write(rows, Commit(commit_number, CHANGES))
        commits = self.commits(commit_number + 1) if self.key else []
        if commits and len(commits) > max(self.compact_after, commits[0].number):
            self.replace(self.read(commit_number + 1), commit_number)
        return stored

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.number}/kind={commit.kind}"

    def _write(self, rows: DataFrame, commit: Commit) -> DataFrame:
        return write_dataset(
            rows.select(*self.schema.fieldNames()), self._folder(commit)
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        read_schema = StructType([*self.schema]).add("commit", "long")
        if not commits:
            return self.spark.createDataFrame([], read_schema).limit(0)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits)).drop("kind")

    def _current(self, rows: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Keep the rows from the latest commit for each key, or all rows if the table has no key."""
        if not self.key or len(commits) <= 1:
            return rows.drop("commit")
        commit_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc("commit")))
        return (
            rows.withColumn("age", commit_rank)
            .where(col("age") == 1)
            .drop("age", "commit")
        )


def _build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a min/max filter. Bounds are collected eagerly, as Parquet pushdown needs literals, not two subqueries."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return (
        lit(False) if min_value is None else col(column).between(min_value, max_value)
    )
