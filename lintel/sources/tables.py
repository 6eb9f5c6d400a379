"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one. Here, every write goes to a new subfolder and
becomes visible once a small, numbered commit file references it. An interrupted job therefore leaves the previous
version readable, a table can be overwritten from its own data, and writes with a batch ID are idempotent.
Concurrent writers are not supported. Nothing is deleted; ``unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.operators.reshape import union_all
from lintel.sources.buckets import get_bucket_count, read_bucketed, write_bucketed
from lintel.sources.files import Folder
from lintel.sources.scratch import create_scratch_folder

MAX_FOLDERS = 32

# Compact a folder with newer ones only once their total row count reaches this fraction of its own.
_MERGE_SHARE = 0.25


@dataclass
class _Commit:
    """Snapshot metadata for one table version.

    ``parts`` lists the data folders, oldest first. ``hidden`` maps a part to the predicates for its logically deleted
    rows, and ``buckets`` to its bucket column and count, if bucketed. ``last_batch`` holds the ID and part of the
    latest batch. Earlier batches since the ``started`` version are tracked in marker files to bound the commit size.
    """

    version: int = 0
    started: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    hidden: dict[str, list[str]] = field(default_factory=dict)
    buckets: dict[str, tuple[str, int]] = field(default_factory=dict)
    last_batch: tuple[str, str] | None = None
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned table that supports overwrite, append and selective overwrite.

    Full-table writes are bucketed by ``bucket_by``, if set. Beyond ``max_folders``, recent appends are compacted into
    one folder using ``merge_fn``, which receives their DataFrames and whether they make up the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: str | None = None,
        max_folders: int = MAX_FOLDERS,
        merge_fn: Callable[
            [list[DataFrame], bool], DataFrame
        ] = lambda part_dfs, _: union_all(part_dfs),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.bucket_by = bucket_by
        self.max_folders = max_folders
        self.merged = merge_fn
        self._log = Folder(spark, f"{self.path}/_commits")
        self._data = Folder(spark, f"{self.path}/data")

    @property
    def version(self) -> int:
        """The latest commit version, or 0. Uses binary search, since streaming creates too many commits to list."""
        upper_bound = next(
            2**n for n in count() if not self._log.exists(_commit_file_name(2**n))
        )
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._log.exists(_commit_file_name(n)),
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def notes(self, version: int | None = None) -> dict:
        """Return the custom metadata (small JSON values) committed with the data."""
        return self._load(version).notes

    def has_applied(self, batch: str | None) -> bool:
        """Return whether ``batch`` has been committed since the table was created or last replaced."""
        if batch is None or not (commit := self._load()).last_batch:
            return False
        return batch == commit.last_batch[0] or self._log.exists(
            _marker_file_name(commit, batch)
        )

    def folders(self, version: int | None = None) -> list[str]:
        """Return the Parquet folders of the given ``version`` (default: latest)."""
        return [self._folder(part) for part in self._load(version).parts]

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders left by superseded versions and uncommitted writes."""
        commit = self._load()
        return sorted(
            map(
                self._folder,
                set(self._data.names()) - {*commit.parts, *(commit.last_batch or ())},
            )
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        commit = self._load_existing(version)
        if commit.partition_by or commit.hidden:
            return union_all(self._visible_rows(commit, part) for part in commit.parts)
        return self._scan(commit, commit.parts)

    def read_writes(self, version: int | None = None) -> list[DataFrame]:
        """Return one DataFrame per write, oldest first."""
        commit = self._load_existing(version)
        return [self._visible_rows(commit, part) for part in commit.parts] or [
            self._scan(commit, [])
        ]

    def last_batch(self) -> str | None:
        """Return the ID of the last committed batch, if any."""
        return (self._load().last_batch or [None])[0]

    def read_last_batch(self) -> DataFrame:
        """Read the rows written by the last batch."""
        commit = self._load_existing()
        return self._scan(commit, [commit.last_batch[1]])

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Commit(schema=StructType.fromDDL(schema).jsonValue()))

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Replace the table with ``df`` and reset its batch history."""
        self._add(
            _Commit(self.version, self.version, partition_by=list(partition_by)),
            df,
            None,
            notes,
        )

    def append(
        self, df: DataFrame, *, batch: str | None = None, notes: Mapping | None = None
    ) -> None:
        """Append ``df``, creating the table if needed. An already committed ``batch`` is skipped."""
        if not self.has_applied(batch):
            self._add(self._load(), df, batch, notes)
        if len(self.folders()) > self.max_folders:
            self._merge_latest_writes()

    def replace_where(self, df: DataFrame, condition: str) -> None:
        """Replace the existing rows that match a SQL ``condition`` with the matching rows of ``df``.

        Existing files are not rewritten. If the condition is on a partition column, reads prune the replaced files.
        """
        commit = self._load_existing()
        for part in commit.parts:
            commit.hidden[part] = sorted({*commit.hidden.get(part, []), condition})
        self._add(commit, df.filter(condition), None, None)

    def rewrite(self, df: DataFrame, *, batch: str | None = None) -> None:
        """Overwrite the table's data with ``df``. Unlike ``replace``, this preserves the batch history."""
        if not self.has_applied(batch):
            self._add(replace(self._load(), parts=[]), df, batch, None)

    def compact(self) -> None:
        """Rewrite the current rows into a single folder."""
        self.rewrite(self.read())

    def annotate(self, notes: Mapping, *, batch: str | None = None) -> None:
        """Write a metadata-only commit with ``notes``, e.g. to record a consistent set of other tables' versions."""
        if not self.has_applied(batch):
            self._finish(self._load(), "", batch, notes)

    def restore(self, version: int) -> None:
        """Roll back to an earlier version. Only supported for tables written without batch IDs."""
        if version != self.version:
            self._publish(replace(self._load(version), version=self.version))

    def _merge_latest_writes(self) -> None:
        """Run size-tiered compaction on the newest folders, so each row is rewritten O(log n) times in total."""
        part_dfs = self.read_writes()
        start = len(part_dfs) - 2
        row_count = part_dfs[-1].count() + part_dfs[-2].count()
        while start and row_count >= _MERGE_SHARE * (
            previous_count := part_dfs[start - 1].count()
        ):
            start = start - 1
            row_count = row_count + previous_count
        commit = self._load()
        commit.parts = commit.parts[:start]
        self._add(commit, self.merged(part_dfs[start:], start == 0), None, None)

    def _add(
        self, commit: _Commit, df: DataFrame, batch: str | None, notes: Mapping | None
    ) -> None:
        commit.schema = commit.schema or df.schema.jsonValue()
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(commit.schema)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )

        part = f"{commit.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        is_whole_table = not commit.parts and not commit.partition_by
        num_buckets = (
            get_bucket_count(self.spark) if self.bucket_by and is_whole_table else 0
        )
        if num_buckets and write_bucketed(
            df, self._folder(part), self.bucket_by, num_buckets
        ):
            commit.buckets[part] = (self.bucket_by, num_buckets)
        else:
            df.write.mode("append").partitionBy(*commit.partition_by).parquet(
                self._folder(part)
            )

        commit.parts.append(part)
        for part_metadata in (commit.hidden, commit.buckets):
            for stale_part in part_metadata.keys() - commit.parts:
                del part_metadata[stale_part]
        self._finish(commit, part, batch, notes)

    def _finish(
        self, commit: _Commit, part: str, batch: str | None, notes: Mapping | None
    ) -> None:
        """Publish the commit, first writing a marker file for the previous batch if ``batch`` supersedes it."""
        commit.notes.update(notes or {})
        if batch is not None:
            if commit.last_batch and not self._log.exists(
                marker := _marker_file_name(commit, commit.last_batch[0])
            ):
                self._log.write_json(marker, {"batch": commit.last_batch[0]})
            commit.last_batch = (batch, part)
        self._publish(commit)

    def _publish(self, commit: _Commit) -> None:
        commit.version += 1
        self._log.write_json(_commit_file_name(commit.version), asdict(commit))

    def _load(self, version: int | None = None) -> _Commit:
        version = version or self.version
        return (
            _Commit(**self._log.read_json(_commit_file_name(version)))
            if version
            else _Commit()
        )

    def _load_existing(self, version: int | None = None) -> _Commit:
        commit = self._load(version)
        if not commit.version:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return commit

    def _folder(self, part: str) -> str:
        return f"{self._data.path}/{part}"

    def _scan(self, commit: _Commit, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).toNullable()
        if len(parts) == 1 and parts[0] in commit.buckets:
            return read_bucketed(
                self.spark, schema, self._folder(parts[0]), *commit.buckets[parts[0]]
            )
        return (
            self.spark.read.schema(schema).parquet(*map(self._folder, parts)).to(schema)
        )

    def _visible_rows(self, commit: _Commit, part: str) -> DataFrame:
        conditions = (
            f"({condition}) IS NOT TRUE" for condition in commit.hidden.get(part, [])
        )
        return reduce(DataFrame.where, conditions, self._scan(commit, [part]))


def create_scratch_table(spark: SparkSession, purpose: str) -> Table:
    """Create a temporary table for jobs without a target. It lasts until the ``scratch_scope`` or application exits."""
    return Table(spark, create_scratch_folder(spark, purpose))


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _marker_file_name(commit: _Commit, batch: str) -> str:
    return f"batch-{commit.started}-{hashlib.sha256(batch.encode()).hexdigest()}.json"
