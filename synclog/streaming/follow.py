"""Follow the journal as a stream and keep the newest entry per file after a cursor.

Progress is by ``journalid`` only, never by ``changetime`` (clients set change times,
and deletes repeat an old one), so there is no watermark.  Each micro-batch writes the
newest entry per file it saw into a fresh attempt folder and commits it with a marker
(``synclog.streaming.commit``); a replayed batch that is already committed is skipped,
so every batch is idempotent, and readers merge the committed folders.  A poll that
finds no new entries writes nothing.
"""

from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclog.operators.journal import FEED_COLUMNS, newest_per_file
from synclog.schemas import JOURNAL
from synclog.streaming.commit import commit, committed_attempt, committed_batches, new_attempt

POLL_SECONDS = 5


def _scope(df: DataFrame, cursor: int, accounts: Optional[Iterable[str]]) -> DataFrame:
    out = df.filter(F.col("journalid") > F.lit(int(cursor)))
    accts = sorted({a.lower() for a in accounts or []})
    if accts:
        out = out.filter(F.lower("accountuid").isin(accts))
    return out


def start_follow(spark: SparkSession, journal_dir: str, out_dir: str, checkpoint: str, cursor: int,
                 accounts: Optional[Iterable[str]] = None, file_glob: Optional[str] = None,
                 available_now: bool = False):
    """Start following the Parquet journal folder; returns the StreamingQuery.

    ``available_now`` processes what is there and stops; otherwise the folder is polled
    every five seconds.  Restarting with the same ``checkpoint`` resumes after the last
    committed batch.
    """
    if cursor is None or cursor < 0:
        raise ValueError("cursor must be an integer >= 0")
    reader = spark.readStream.schema(JOURNAL)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(journal_dir)
    scoped = _scope(stream, cursor, accounts).select(*FEED_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int):
        if committed_attempt(spark, out_dir, batch_id):
            return
        newest = newest_per_file(batch)
        if newest.limit(1).count() == 0:
            return
        folder, attempt = new_attempt(out_dir, batch_id)
        newest.write.parquet(folder)
        commit(spark, out_dir, batch_id, attempt)

    writer = scoped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{POLL_SECONDS} seconds")
    return writer.start()


def followed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest entry per file over every committed batch."""
    folders = [f for _, f in committed_batches(spark, out_dir)]
    if not folders:
        return spark.createDataFrame([], JOURNAL).select(*FEED_COLUMNS)
    parts = spark.read.schema(JOURNAL).parquet(*folders)
    return newest_per_file(parts.select(*FEED_COLUMNS))
