"""Merge-on-read Parquet tables that append and upsert without rewriting or deleting files."""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.days import month_number
from shelfcast.sources import files

MAX_CHANGE_SETS = 16

_MONTH_COLUMN = "_month"


class _Version(NamedTuple):
    """A commit covering versions ``since`` through ``number``, inclusive."""

    since: int
    number: int
    folder: str


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class VersionedTable:
    """A table stored as numbered commits: a base version followed by change sets.

    A write is committed once Spark creates its ``_SUCCESS`` marker, so an interrupted write leaves
    the table unchanged. Writes are idempotent per version number, which lets a stream replay a
    batch. With a ``key``, whose columns must not be null, rows are upserted; without one they are
    appended. Concurrent writers are not supported.

    ``date_column`` names a date column in the key. When set, the table is partitioned by month,
    and joins read only the partitions being changed or looked up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        date_column: str = "",
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._date_column = date_column
        self._schema: StructType | None = None
        self._finished: dict[str, _Version] = {}

    def exists(self) -> bool:
        return bool(self._versions())

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already exists."""
        self.write(df, version=0)

    def write(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit ``changes`` (at most one row per key) as ``version``, by default the next one.

        The cost scales with the size of the changes, not the table. Once enough change sets
        accumulate, the most recent ones are compacted into one to keep reads cheap.
        """
        versions = self._versions()
        latest_version = versions[-1].number if versions else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        start_version = latest_version + 1
        if len(versions) > MAX_CHANGE_SETS:
            to_compact = self._worth_folding(versions)
            start_version = to_compact[0].since
            changes = self._overlay(self._merge(to_compact), changes)
        self._commit(changes, start_version, version)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._merge(self._versions())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in ``keys``."""
        df = self._scan(self._versions()).filter(self._in_months_of(keys))
        distinct_keys = keys.select(self.key).distinct().hint("shuffle_hash")
        return self._latest(df.join(distinct_keys, self.key, "left_semi"))

    def _versions(self) -> list[_Version]:
        """List the active commits, oldest first, skipping those superseded by compaction."""
        folders = files.glob_paths(self.spark, self.path, "_version=*")
        versions, index = [], len(folders)
        while index:
            index -= 1
            if version := self._finished_write(folders[index]):
                versions.insert(0, version)
                if version.since < version.number:
                    index = bisect_left(
                        folders, version.since, hi=index, key=_parse_partition_value
                    )
        return versions

    def _finished_write(self, folder: str) -> _Version | None:
        if folder not in self._finished:
            for marker in files.glob_paths(self.spark, folder, "_write=*/_SUCCESS"):
                commit_path = marker.removesuffix("/_SUCCESS")
                self._finished[folder] = _Version(
                    int(commit_path.split("-")[-2]),
                    _parse_partition_value(folder),
                    commit_path,
                )
        return self._finished.get(folder)

    def _worth_folding(self, versions: list[_Version]) -> list[_Version]:
        """Select versions to compact: the latest two, plus earlier ones until one is larger than
        all later versions combined. A large table is therefore rewritten only after a comparable
        number of bytes has changed."""
        *sizes, total_bytes = (
            files.size(self.spark, version.folder) for version in versions
        )
        total_bytes += sizes.pop()
        while sizes and sizes[-1] <= total_bytes:
            total_bytes += sizes.pop()
        return versions[len(sizes) :]

    def _commit(self, df: DataFrame, start_version: int, version: int) -> None:
        folder = f"{self.path}/_version={version:010d}/_write=since-{start_version}-{uuid4().hex}"
        if self._date_column:
            with_month = df.withColumn(_MONTH_COLUMN, month_number(self._date_column))
            # Changes are spread across tasks; rebalance so each does not write a file per month.
            with_month = (
                with_month.hint("rebalance", _MONTH_COLUMN) if version else with_month
            )
            # Save the schema separately: an empty partitioned write leaves no file to infer it from.
            if not start_version:
                df.limit(0).write.mode("append").parquet(f"{self.path}/columns")
            with_month.write.partitionBy(_MONTH_COLUMN).parquet(folder)
        else:
            df.write.parquet(folder)
        if not start_version:
            self._schema = df.schema

    def _scan(self, versions: list[_Version]) -> DataFrame:
        """Read all rows in ``versions``, including their partition columns."""
        if not versions:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if self._schema is None:
            schema_path = (
                f"{self.path}/columns" if self._date_column else versions[0].folder
            )
            self._schema = self.spark.read.parquet(schema_path).schema
        schema = (
            StructType([*self._schema])
            .add("_version", "long")
            .add(_MONTH_COLUMN, "integer")
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(version.folder for version in versions))

    def _merge(self, versions: list[_Version]) -> DataFrame:
        if not self.key or len(versions) <= 1:
            return self._scan(versions).select(self._schema.names)
        base = self._scan(versions[:1])
        changes = self._scan(versions[1:])
        columns = self._schema.names
        in_changed_partition = self._in_months_of(changes)
        changes = (
            self._latest(changes) if len(versions) > 2 else changes.select(columns)
        )
        merged = self._overlay(
            base.filter(in_changed_partition).select(columns), changes
        )
        return base.filter(~in_changed_partition).select(columns).union(merged)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._schema.names), "_version")
        return df.groupBy(self.key).agg(latest_row.alias("_row")).select("_row.*")

    def _in_months_of(self, keys: DataFrame) -> Column:
        if not self._date_column:
            return F.lit(True)
        months = keys.select(month_number(self._date_column)).distinct().collect()
        return F.col(_MONTH_COLUMN).isin([month for (month,) in months])

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        if self.key:
            base = base.join(
                changes.select(self.key).hint("shuffle_hash"), self.key, "left_anti"
            )
        return changes.unionByName(base).select(self._schema.names)
