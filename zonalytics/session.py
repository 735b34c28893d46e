"""Session helpers: the shared folder for job outputs and reliable checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "zonalytics.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder (HDFS, S3, ...);
    it is read from the session. A local-mode session without one gets a new folder
    under its warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a shared folder before running zonalytics jobs"
            )
        configured = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints-{uuid.uuid4().hex}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``zonalytics.output.dir`` or beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/zonalytics-output"


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``; earlier runs are never touched."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Writes ``df`` as Parquet into a fresh shared folder and returns the stored copy.

    Cuts the lineage (later jobs plan against a plain scan) and survives the loss of an
    executor. Adaptive execution sizes the files by their data, so a few rows come back in
    one partition and a large table in many.
    """
    path = fresh_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
