"""Read the service's tables from a folder of Parquet files with their declared schemas."""

import os

from pyspark.sql import DataFrame, SparkSession

from synclog.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema of ``name``.

    Column pruning and predicate pushdown still apply: later ``select``/``filter``
    calls reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
