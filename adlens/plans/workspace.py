"""Where jobs put intermediate and scratch output.

Jobs that stage data before replacing a store, or that need a folder for
streaming progress, use the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  Each run has its own
folder there, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


#: One driver process is one run; all it stages lies in one folder, which can
#: be removed as a whole once the run's results are no longer read.
RUN_ID = uuid.uuid4().hex[:16]


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It must be configured (``spark.checkpoint.dir``), since only the operator
    knows which folder every executor can reach.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return conf.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for ``name`` in this run's part of the shared folder."""
    return f"{shared_dir(spark)}/adlens/run-{RUN_ID}/{name}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where one result feeds several writes, or where a job replaces data
    it has read: the table is complete before anything is replaced, a lost
    executor does not force a rescan of the inputs, and the planner sees the
    table's real size when it picks join strategies.  The table is left in
    place because the returned DataFrame reads from it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
