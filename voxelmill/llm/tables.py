"""Read text tables stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelmill.cluster import BATCH_SIZES, set_defaults, count_task_slots


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    set_defaults(spark, BATCH_SIZES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few partitions to use all task slots."""
    docs = read_table(spark, data_dir, "documents")
    return (
        docs
        if docs.rdd.getNumPartitions() >= count_task_slots(spark)
        else docs.repartition(count_task_slots(spark))
    )
