"""Updatable Parquet tables that stay consistent when a job is interrupted.

Each write goes to a new folder and is committed by creating a marker file, so readers never see a
partial write and retries are detected. Nothing is overwritten or deleted. Each table expects one
writer at a time.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from grandstand.operators.joins import lookup_join
from grandstand.sources import files
from grandstand.sources.workspace import materialize

# Partition values to read, as strings. None reads all partitions.
Partitions = Iterable[str | None] | None


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str | None = None,
        order: str | None = None,
    ):
        """Filters on ``partition`` prune partitions; filters on ``order`` skip Parquet pages."""
        self.spark = spark
        self.folder = files.Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self.order = order

    def commits(self) -> dict[int, str]:
        """Map each commit ID to its data subfolder, in ascending order."""
        return {
            int(name.split("-")[0]): f"_data/{name}"
            for name in self.folder.names("_commits")
        }

    def next_number(self) -> int:
        """Return the next commit ID, starting at 1."""
        return max(self.commits(), default=0) + 1

    def _commit(self, df: DataFrame, commit_id: int, commit_type: str = "rows") -> None:
        if self.partition:
            # Write each small partition as one file, and split skewed partitions across tasks.
            df = df.hint("rebalance", self.partition)
        if self.order:
            df = df.sortWithinPartitions(*filter(None, [self.partition, self.order]))
        self._write(df, commit_id, commit_type)

    def _write(self, df: DataFrame, commit_id: int, commit_type: str) -> None:
        name = f"{commit_id:012d}-{commit_type}-{uuid.uuid4().hex}"
        df.write.parquet(self.folder / f"_data/{name}", partitionBy=self.partition)
        self.folder.touch(f"_commits/{name}")

    def _chosen(self, folders: Iterable[str], partitions: Partitions) -> list[str]:
        if partitions is None:
            return list(folders)
        partition_names = {
            f"{self.partition}={value or '__HIVE_DEFAULT_PARTITION__'}"
            for value in partitions
        }
        return [name for name in folders if name in partition_names]

    def _scan(
        self, names: Sequence[str], schema: StructType, **options: str
    ) -> DataFrame:
        paths = [files.escape_glob(self.folder / name) for name in names]
        return self.spark.read.schema(schema).options(**options).parquet(*paths)


class AppendTable(_Table):
    """A standard Parquet table, readable by any tool, with idempotent appends by commit ID."""

    def append(self, df: DataFrame, commit_id: int) -> bool:
        """Append a batch or resume an interrupted append. Return whether ``df`` was computed."""
        is_new = commit_id not in self.commits()
        if is_new:
            self._commit(df.to(self.schema), commit_id)
        self.folder.move(dict(self._moves(self.commits()[commit_id], "")))
        return is_new

    def recover(self) -> None:
        """Finish moving the last commit's staged files if the append was interrupted."""
        for staging_dir in list(self.commits().values())[-1:]:
            self.folder.move(dict(self._moves(staging_dir, "")))

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        names = self._chosen(self.folder.names(), partitions)
        if not names:
            return self._scan([], self.schema)
        roots = [""] if partitions is None else names
        return self._scan(roots, self.schema, basePath=self.folder.path).to(self.schema)

    def _moves(self, staging_dir: str, target_dir: str) -> Iterator[tuple[str, str]]:
        existing_names = set(self.folder.names(target_dir))
        for name in self.folder.names(staging_dir):
            if name in existing_names and name.startswith(f"{self.partition}="):
                yield from self._moves(f"{staging_dir}/{name}", f"{name}/")
            else:
                yield f"{staging_dir}/{name}", target_dir + name


class SnapshotTable(_Table):
    """A versioned table in which each write is a full snapshot."""

    def replace(self, df: DataFrame) -> int:
        """Write a new snapshot and return its version. ``df`` may be derived from ``read``."""
        version = self.next_number()
        self._write(df.to(self.schema), version, "rows")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        commits = self.commits()
        names = [commits[version]] if version else list(commits.values())[-1:]
        return self._scan(names, self.schema).to(self.schema)


def save_version(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` as the latest version of a ``SnapshotTable`` and read it back."""
    table = SnapshotTable(
        df.sparkSession, path, df.schema.toNullable().toDDL(), partition
    )
    return table.read(table.replace(df))


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written by ``save_version``."""
    folder = files.Folder(spark, path)
    return spark.read.parquet(
        *(
            files.escape_glob(folder / f"_data/{name}")
            for name in folder.names("_commits")[-1:]
        )
    )


class KeyedTable(_Table):
    """A merge-on-read table for upserts that are small relative to the table.

    An update writes only the rows for its keys, and reads filter out older rows for those keys.
    The key must determine the partition. Each partition is compacted once its own update count
    exceeds ``max_changes``, which bounds read cost without rewriting inactive partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: str | None = None,
        max_changes: int = 16,
        partition: str | None = None,
    ):
        # Partition by a copy of the column so that one scan can read folders from many commits.
        super().__init__(spark, path, schema, partition and "part", order)
        self.key = list(key)
        self.max_changes = max_changes
        self._part = {"part": col(partition)} if partition else {}
        self._stored = (
            StructType([*self.schema])
            .add("removed", "boolean")
            .add("update_no", "long")
        )
        self._folders_of = (
            cache(self.folder.names) if partition else lambda commit: [""]
        )

    def update(self, changes: DataFrame, commit_id: int) -> bool:
        """Upsert ``changes``, replacing all rows for their keys. ``removed`` rows are tombstones.

        Commit IDs must increase with each update. Return whether ``commit_id`` was new.
        """
        if commit_id in self.commits():
            return False
        if "removed" not in changes.columns:
            changes = changes.withColumn("removed", lit(False))
        df = changes.withColumn("update_no", lit(commit_id)).to(self._stored)
        self._commit(df.withColumns(self._part), commit_id)
        live_dirs = self._live()
        if to_compact := [
            dirs for dirs in live_dirs.values() if len(dirs) > self.max_changes + 1
        ]:
            self._commit(
                self._current(to_compact, lit(True)).withColumns(self._part),
                commit_id,
                "whole",
            )
        return True

    def read(
        self, predicate: Column | None = None, partitions: Partitions = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by a scan predicate and partition values."""
        live_dirs = self._live()
        selected_dirs = [
            live_dirs[name] for name in self._chosen(live_dirs, partitions)
        ]
        df = self._current(selected_dirs, lit(True) if predicate is None else predicate)
        return df.select(self.schema.names)

    def read_update(self, commit_id: int) -> DataFrame:
        """Read the rows written by one update, excluding tombstones."""
        name = next(
            n
            for n in self.folder.names("_commits")
            if n.startswith(f"{commit_id:012d}-rows")
        )
        return (
            self._scan([f"_data/{name}"], self._stored)
            .filter(~col("removed"))
            .to(self.schema)
        )

    def _live(self) -> dict[str, list[str]]:
        """Map each partition to its data folders, starting from its latest compaction."""
        live_dirs = defaultdict(list)
        for commit in self.folder.names("_commits"):
            for name in self._folders_of(f"_data/{commit}"):
                if "-whole-" in commit:
                    live_dirs[name].clear()
                live_dirs[name].append(f"_data/{commit}/{name}")
        return live_dirs

    def _current(self, partitions: list[list[str]], predicate: Column) -> DataFrame:
        df = self._scan(list(chain(*partitions)), self._stored).filter(
            predicate & ~col("removed")
        )
        if not (update_dirs := [name for dirs in partitions for name in dirs[1:]]):
            return df
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = struct(*self.key).alias("_key")
        updates_by_key = self._scan(update_dirs, self._stored).groupBy(join_key)
        latest_updates = materialize(
            updates_by_key.agg(F.max("update_no").alias("_newest"))
        )
        is_stale = col("update_no") < col("_newest")
        current = lookup_join(
            df.select("*", join_key), latest_updates, ["_key"], "left_anti", is_stale
        )
        return current.drop("_key")
