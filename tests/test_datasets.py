"""Datasets replaced by version."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from zonalytics.plans import lake
from zonalytics.sources.datasets import current_version, read_dataset, replace_dataset


def test_second_version_replaces_first_and_failed_one_does_not(spark, tmp_path):
    path = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, path)
    replace_dataset(spark.range(5), path)
    before = read_dataset(spark, path)
    replace_dataset(before.where("id > 2"), path)
    assert sorted(r.id for r in read_dataset(spark, path).collect()) == [3, 4]
    assert before.count() == 5  # a reader of the old version isn't disturbed
    kept = current_version(spark, path)
    with pytest.raises((SparkRuntimeException, PythonException)):
        replace_dataset(spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")).alias("id")), path)
    assert current_version(spark, path) == kept


def test_staged_rows_replace_those_of_the_run_before(spark, check, small_root, tmp_path):
    path = str(tmp_path / "staged")
    for _ in range(2):
        check(lambda s, root: lake.lake_staged_etl(s, root, path), lake.LAKE_STAGED_ETL_SQL, small_root)
    assert read_dataset(spark, path).count() == spark.read.parquet(f"{small_root}/zone_stats_raw.parquet").count()
