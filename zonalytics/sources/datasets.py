"""Datasets that are replaced as a whole, by version.

Each version is a Parquet folder of its own under ``versions``. An empty file under
``current``, created once the version is complete, makes it the one that readers get: the
file with the greatest name counts. So a reader sees the old version or the new one, never a
part of either. Earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _markers(spark: SparkSession, path: str) -> list[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/current")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the dataset's newest complete version, or None before the first one."""
    markers = _markers(spark, path)
    return f"{path}/versions/{markers[-1]}" if markers else None


def replace_dataset(df: DataFrame, path: str) -> str:
    """Writes ``df`` as the new version of the dataset at ``path`` and returns its folder.

    ``df`` may read the version that it replaces. If the write fails, readers keep the old one.
    """
    spark = df.sparkSession
    markers = _markers(spark, path)
    number = int(markers[-1].split("-")[0]) + 1 if markers else 1
    version = f"{number:012d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/versions/{version}")
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/current/{version}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return f"{path}/versions/{version}"


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the dataset at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a dataset at {path}")
    return spark.read.parquet(version)
