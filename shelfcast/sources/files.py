"""File listing, metadata and header utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# These settings give each task exactly one file split.
_ONE_SPLIT_PER_PARTITION_CONFIG = {
    "spark.sql.files.openCostInBytes": 2**40,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


class _LazyPathList(Sequence[str]):
    """A lazy view of a JVM file listing that makes Py4J calls only for the entries accessed."""

    def __init__(self, statuses):
        self._statuses = statuses
        self._positions = range(len(statuses))

    def __len__(self) -> int:
        return len(self._positions)

    def __getitem__(self, index: int) -> str:
        return self._statuses[self._positions[index]].getPath().toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Sequence[str]:
    """Return the paths under ``folder`` that match a glob pattern, sorted by name."""
    escaped = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{escaped}/{pattern}")
    return _LazyPathList(file_system.globStatus(hadoop_path) or ())


def listing(spark: SparkSession, *paths: str) -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modificationTime`` without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).drop("content")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a data file under ``paths`` is added, removed or
    rewritten."""
    digest = F.hex(F.bit_xor(F.xxhash64("*")))
    return "{} files, {}".format(
        *listing(spark, *paths).agg(F.count("*"), digest).first()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each text file's URL (``file``) and first ``line``, filtering during the scan."""
    session = spark.newSession()
    for name, value in _ONE_SPLIT_PER_PARTITION_CONFIG.items():
        session.conf.set(name, value)
    # The lower 33 bits of this ID are the row index within the partition. A Python function that
    # stopped after one line would still be sent all the remaining lines.
    is_first_line = "_metadata.file_block_start = 0 AND shiftleft(monotonically_increasing_id(), 31) = 0"
    lines = session.read.text(path).filter(is_first_line)
    return lines.selectExpr("_metadata.file_path AS file", "value AS line")
