"""Loading an existing flat profile history into the partitioned store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.readers import read_profile_store


def seed_profile_store(spark: SparkSession, history: DataFrame, store_path: str) -> DataFrame:
    """Write a flat ``[user_id, day, tags_text]`` history as a new profile
    store partitioned by ``day`` at ``store_path``; returns the store."""
    (history.select("user_id", "tags_text", "day")
     .write.mode("errorifexists").partitionBy("day").parquet(store_path))
    return read_profile_store(spark, store_path)
