"""Job output and checkpoint storage. Existing data is never overwritten or deleted."""

import atexit
import logging
import shutil
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local
from shelfcast.sources import files
from shelfcast.sources.records import create_dataframe
from shelfcast.sources.tables import read_parquet
from shelfcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The number of partition files a task can keep open, and the row group size buffered for each.
MAX_OPEN_WRITERS = 20
_YEARLY_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.size.statistics.enabled": False,
}

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_writes_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must specify it. A local session may leave that unset,
    in which case a temporary directory is used for the lifetime of the process.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers until the last write using this context finishes.
    An explicit session setting takes precedence."""
    with _writes_lock:
        owns_config = (
            spark in _active_writes
            or spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is None
        )
        if owns_config:
            _active_writes[spark] += 1
            spark.conf.set(_CONCURRENT_WRITERS_KEY, MAX_OPEN_WRITERS)
    try:
        yield
    finally:
        with _writes_lock:
            if owns_config:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_CONCURRENT_WRITERS_KEY)


def write_partitioned_by_year(df: DataFrame, path: str, **options: bool) -> None:
    """Write Parquet partitioned by ``year``, using concurrent writers to avoid Spark's default
    per-task sort and spill. ``options`` are passed to the Parquet writer."""
    with _enable_concurrent_writers(df.sparkSession):
        df.write.options(**_YEARLY_PARQUET_OPTIONS, **options).partitionBy(
            "year"
        ).parquet(path)


def create_partitioned_by_month(table: VersionedTable, df: DataFrame) -> None:
    """Create a table that has a ``date_column``, avoiding the sort as in
    :func:`write_partitioned_by_year`. A task falls back to sorting its remaining rows once it has
    opened :data:`MAX_OPEN_WRITERS` files."""
    with _enable_concurrent_writers(df.sparkSession):
        table.create(df)


class Workspace:
    """The output directory of a run. Defaults to a new subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or f"{get_shared_dir(spark)}/run-{uuid4().hex}"

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        folder: str | None,
        sources: Sequence[str],
        *arguments: object,
    ) -> Self:
        """Create the workspace for a job that reads ``sources``. A retry with the same ``folder``
        reuses completed stages, but is rejected if the sources or arguments have changed.
        """
        workspace = cls(spark, folder)
        if folder:
            workspace.claim(*arguments, sources=sources)
        return workspace

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name))

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a :meth:`stage` and return a DataFrame that reads the output."""
        path = self.stage(name, df.write.partitionBy(*partition_by).parquet)
        stored = read_parquet(self.spark, path, schema=df.schema)
        return stored.select(df.columns) if partition_by else stored

    def table(
        self, name: str, key: Sequence[str] = (), date_column: str = ""
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), key, date_column)

    def claim(self, *arguments: object, sources: Sequence[str] = ()) -> None:
        """Record this run's arguments and inputs, raising ``ValueError`` if they differ from an
        earlier run's. Files under ``sources`` are compared by path, size and modification time.
        """
        signature = repr(arguments)
        if sources:
            signature += f" on {files.fingerprint(self.spark, *sources)}"
        folder = self.stage(
            "arguments",
            create_dataframe(self.spark, [(signature,)], "text string").write.text,
        )
        (stored_signature,) = self.spark.read.text(folder).first()
        if stored_signature != signature:
            raise ValueError(
                f"{self.folder} holds a run of {stored_signature}, not of {signature}"
            )

    def stage(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Populate the directory ``name`` with ``write_fn``, unless an earlier run completed it.

        Output goes to a temporary directory that is renamed on success, so an interrupted run can
        be retried safely.
        """
        if files.exists(self.spark, self.path(name)):
            log.info("kept the finished stage %s", name)
        else:
            attempt_path = self.path(f"attempt-{uuid4().hex}")
            write_fn(attempt_path)
            files.rename(self.spark, attempt_path, self.path(name))
            log.info("finished the stage %s", name)
        return self.path(name)

    def stage_table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`store`, but call ``build_fn`` only if needed, for plans costly to build."""
        self.stage(name, lambda path: build_fn().write.parquet(path))
        return self.read(name)
