"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from lendmart.session import checkpoint_root, new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read
    back. What follows reads the files, so a lost executor costs no recomputation of what
    came before, and jobs that use the rows twice compute them once. The folders are
    scratch: they may be cleared once the session has ended."""
    path = new_run_folder(checkpoint_root(df.sparkSession), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clear_shuffles(spark: SparkSession) -> None:
    """Free the disk space of finished steps. Spark deletes shuffle files when the driver has
    collected the plans that made them as garbage, which may take until long after a large step
    is stored; this asks for it now, twice, as the first time only ends what refers to them.
    Plans that are still in use keep theirs."""
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
