"""The object store as a table of (name, data): scan, put and delete.

The Parquet blob table is the source of truth; Spark's ``binaryFile`` reader can load a
folder of raw files into the same shape with ``load_files``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_files(spark, folder: str) -> DataFrame:
    """Objects from a folder of files, named by file name (empty files are skipped by Spark)."""
    raw = spark.read.format("binaryFile").load(folder)
    return raw.select(F.element_at(F.split("path", "/"), -1).alias("name"), F.col("content").alias("data"))


def object_scan(objects: DataFrame, names: DataFrame = None, with_data: bool = True) -> DataFrame:
    """Objects whose name is in ``names`` (all objects when None), with their byte size."""
    if names is not None:
        n = names.select(F.col(names.columns[0]).alias("name")).distinct()
        objects = objects.join(n, "name", "left_semi")
    cols = ["name", F.octet_length("data").cast("long").alias("size")]
    return objects.select(*cols, "data") if with_data else objects.select(*cols)


def object_put(objects: DataFrame, written: DataFrame) -> DataFrame:
    """Objects after writes, whole or in chunks: a written name replaces all that is stored under it."""
    kept = objects.join(written.select("name"), "name", "left_anti")
    return kept.select(*written.columns).unionByName(written)


def object_delete(objects: DataFrame, names: DataFrame) -> DataFrame:
    """Objects after deleting the listed names (exact match); unknown names are ignored."""
    n = names.select(F.col(names.columns[0]).alias("name")).distinct()
    return objects.join(n, "name", "left_anti")
