"""Outputs kept as numbered versions.

A writer never deletes: each run writes the next ``version=N`` folder
below the output path (failing rather than touching an existing one), and
readers take the newest version that finished writing, which is the one
with Spark's ``_SUCCESS`` marker.  A rerun thus replaces what readers see
without removing the earlier files, and a run that stopped half way is
simply never read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def numbered_children(spark: SparkSession, folder: str, prefix: str = VERSION_PREFIX,
                      committed: bool = True) -> list[int]:
    """Numbers N of the ``<folder>/<prefix>N`` folders, only finished ones if ``committed``."""
    fs, root = _fs_path(spark, folder)
    if not fs.exists(root):
        return []
    numbers = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if not committed or fs.exists(status.getPath().suffix("/_SUCCESS")):
                numbers.append(int(name[len(prefix):]))
    return sorted(numbers)


def next_version_path(spark: SparkSession, folder: str, prefix: str = VERSION_PREFIX) -> str:
    """The folder for a new version: one past every version present, finished or not."""
    numbers = numbered_children(spark, folder, prefix, committed=False)
    return f"{folder.rstrip('/')}/{prefix}{(numbers[-1] + 1) if numbers else 1}"


def latest_version_path(spark: SparkSession, folder: str, prefix: str = VERSION_PREFIX) -> str:
    """The newest finished version below ``folder``."""
    numbers = numbered_children(spark, folder, prefix)
    if not numbers:
        raise FileNotFoundError(f"no finished version under {folder}")
    return f"{folder.rstrip('/')}/{prefix}{numbers[-1]}"
