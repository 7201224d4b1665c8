"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotaflow.sinks.writers import new_run_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``base_dir/name.parquet``, a file or a folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs no more than the tasks that
    read the table. The files belong to the run and lie in a folder of its own.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
