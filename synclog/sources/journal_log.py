"""A journal that grows: committed segments of entries behind the journal table.

A run stores its entries numbered from 1 and then claims the next free ids by creating the marker
of the next segment, which only one writer can create; the marker says which ids the segment has.
A writer that finds the segment taken goes on to the one after it, with later ids and without writing its
entries again.  Ids are never used twice, and readers see a segment whole or not at all.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclog.operators.files import last_journal_id
from synclog.schemas import JOURNAL
from synclog.streaming.commit import create_marker, read_marker


def segments(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """(entries folder, first id, last id) of every committed segment in order."""
    found = []
    while text := read_marker(spark, f"{folder}/segment-{len(found)}"):
        name, first, last = text.split()
        found.append((f"{folder}/{name}", int(first), int(last)))
    return found


def appended(spark: SparkSession, folder: str) -> DataFrame:
    """All entries of the committed segments."""
    out = spark.createDataFrame([], JOURNAL)
    for path, first, _ in segments(spark, folder):
        out = out.unionByName(spark.read.schema(JOURNAL).parquet(path).withColumn("journalid", F.col("journalid") + (first - 1)))
    return out


def append(spark: SparkSession, journal: DataFrame, entries: DataFrame, folder: str) -> DataFrame:
    """Append ``entries``, whose journalid counts from 1 without gaps, behind ``journal`` and what ``folder`` holds; returns them with their ids."""
    name = f"entries-{uuid.uuid4().hex}"
    entries.select(*JOURNAL.names).write.parquet(f"{folder}/{name}")
    stored = spark.read.schema(JOURNAL).parquet(f"{folder}/{name}")
    count, start = stored.count(), last_journal_id(journal)
    while count:
        taken = segments(spark, folder)
        first = (taken[-1][2] if taken else start) + 1
        if create_marker(spark, f"{folder}/segment-{len(taken)}", f"{name} {first} {first + count - 1}"):
            return stored.withColumn("journalid", F.col("journalid") + (first - 1))
    return stored
