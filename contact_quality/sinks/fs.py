"""File-system checks and moves through Hadoop's FileSystem, for any storage
the cluster can reach (HDFS, object stores, local disks)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def fs_path(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds an output whose Spark write job committed."""
    fs, p = fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of all files below ``paths``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    )
    total = files.agg(F.count("file"), F.bit_xor("file")).first()
    return f"{total[0]}-{(total[1] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def move_aside(spark: SparkSession, path: str, label: str) -> str:
    """Rename ``path`` to ``<path>.<label>-<id>``, keeping its files; return the new name."""
    fs, p = fs_path(spark, path)
    target = f"{path.rstrip('/')}.{label}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not move {path} aside")
    return target
