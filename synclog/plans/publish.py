"""Store the tables that one run of a job produces, all together or not at all."""

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from synclog.session import checkpoint_dir
from synclog.streaming.commit import commit, committed_attempt, new_attempt, subfolders

# A table, or a function that makes it from the tables stored before it.
Table = DataFrame | Callable[[dict[str, DataFrame]], DataFrame]


def published(spark: SparkSession, tables: dict[str, Table] | Callable[[], dict[str, Table]], folder: str | None = None) -> dict[str, DataFrame]:
    """Write the tables below ``folder`` and return them as stored.

    A marker written last makes the run visible, so a run that stops earlier leaves nothing to
    read.  If ``folder`` already holds a published run, nothing is computed or written and that
    run is returned; jobs that compute while they make their tables therefore pass a function.
    By default the folder is a fresh one on the shared checkpoint store.
    """
    folder = folder or os.path.join(checkpoint_dir(spark), f"published-{uuid.uuid4().hex}")
    found = committed_attempt(spark, folder, 0)
    if found is None:
        attempt_folder, attempt = new_attempt(folder, 0)
        stored = {}
        for name, table in (tables() if callable(tables) else tables).items():
            table = table(stored) if callable(table) else table
            table.write.parquet(f"{attempt_folder}/{name}")
            stored[name] = spark.read.schema(table.schema).parquet(f"{attempt_folder}/{name}")
        if commit(spark, folder, 0, attempt):
            return stored
        found = committed_attempt(spark, folder, 0)
    return {name: spark.read.parquet(f"{found}/{name}") for name in subfolders(spark, found)}
