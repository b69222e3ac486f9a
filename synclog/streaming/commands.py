"""Apply file commands continuously; the result does not depend on when they arrive.

Every micro-batch keeps its new commands and, for the files they name, the row after the last
command.  If all new commands of a file are newer than those applied before, the file goes on
from its kept row; if one arrives late, that file alone is applied again from the starting
catalog with all its commands in order, and the new outcomes replace the old ones.  Journal ids
are ranks over all accepted commands, so they are given when the journal is read and not when a
batch is written.

A batch publishes its commands, rows and outcomes together with one marker
(``synclog.streaming.commit``); a replayed batch that is already published is skipped, and nothing
is overwritten.  A command delivered twice counts once.
"""

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synclog.functions.payload import change_payload
from synclog.operators import files as FO
from synclog.operators.file_commands import ACCEPTED_STATUS, apply_file_commands
from synclog.operators.ranking import block_rank
from synclog.schemas import FILE, FILE_COLUMNS, FILE_COMMANDS, JOURNAL
from synclog.session import materialize
from synclog.streaming.commit import commit, committed_attempt, committed_batches, new_attempt

OUTCOMES = "seq long, op string, status int, fileuid string, accountuid string, deviceuid string, changes string, changetime long"


def _key() -> Column:
    return F.coalesce(F.lower("fileuid"), F.lit(""))


def _kept(spark: SparkSession, state_dir: str, name: str, schema) -> DataFrame:
    """One table of all published batches, with the ``batch`` that each row comes from."""
    # The filter lets the planner see that there are no rows, and drop every join with them.
    out = spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long")).filter(F.lit(False))
    for batch, folder in committed_batches(spark, state_dir):
        out = out.unionByName(spark.read.schema(schema).parquet(f"{folder}/{name}").withColumn("batch", F.lit(batch).cast("long")))
    return out


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """Of the rows with one ``key`` those that the latest batch wrote."""
    columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(F.col(key).alias("__key")).agg(F.max_by(F.struct(*columns), "batch").alias("r")).select("r.*")


def _touched(catalog: DataFrame, states: DataFrame, commands: DataFrame, batch: DataFrame, folder: str):
    """(rows to start from, commands to apply) for the files that new commands of ``batch`` name.

    The new commands are stored in ``folder`` and read from there.
    """
    batch = batch.withColumn("key", _key())
    mine = commands.drop("batch").withColumn("key", _key()).join(batch.select("key").distinct(), "key", "left_semi")
    batch.join(mine.select("seq"), "seq", "left_anti").select(*FILE_COMMANDS.names).write.parquet(folder)
    fresh = batch.sparkSession.read.schema(FILE_COMMANDS).parquet(folder).withColumn("key", _key())
    last = mine.groupBy("key").agg(F.max("seq").alias("last"))
    turn = materialize(fresh.groupBy("key").agg(F.min("seq").alias("first")).join(last, "key", "left").select("key", (F.col("first") < F.col("last")).alias("late")))
    late = turn.filter("late").select("key")
    again = mine.join(late, "key", "left_semi")
    # A late file starts over; the others go on from their kept row or, the first time, from the catalog.
    kept = _newest(states, "fileuid").join(turn.join(late, "key", "left_anti"), _key() == F.col("key"), "left_semi")
    kept = materialize(kept.select(*FILE_COLUMNS))
    start = catalog.join(turn, _key() == F.col("key"), "left_semi").join(kept.select(F.lower("fileuid").alias("key")), _key() == F.col("key"), "left_anti")
    return start.select(*FILE_COLUMNS).unionByName(kept), fresh.unionByName(again)


def start_command_stream(spark: SparkSession, commands_dir: str, catalog_path: str,
                         state_dir: str, checkpoint: str, file_glob: Optional[str] = None,
                         available_now: bool = False, max_files_per_trigger: int = None):
    """Start applying the command folder as a stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(FILE_COMMANDS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(commands_dir)

    def apply_batch(batch: DataFrame, batch_id: int):
        if committed_attempt(spark, state_dir, batch_id):
            return
        catalog = spark.read.schema(FILE).parquet(catalog_path)
        states, commands = _kept(spark, state_dir, "states", FILE), _kept(spark, state_dir, "commands", FILE_COMMANDS)
        folder, attempt = new_attempt(state_dir, batch_id)
        start, due = _touched(catalog, states, commands, batch, f"{folder}/commands")
        applied = apply_file_commands(start, due.select(*batch.columns))
        accepted = F.col("status").isin(*ACCEPTED_STATUS)
        outcomes = applied.outcomes.select(
            "seq", "op", "status", "fileuid", F.col("cmd_accountuid").alias("accountuid"), "deviceuid",
            F.when(accepted, change_payload()).alias("changes"), F.when(accepted, F.col("changetime")).alias("changetime"))
        applied.snapshot.select(*FILE_COLUMNS).write.parquet(f"{folder}/states")
        outcomes.write.parquet(f"{folder}/outcomes")
        commit(spark, state_dir, batch_id, attempt)

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def _numbered(spark: SparkSession, journal_path: str, state_dir: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted outcomes with their journal ids, all others), with ``seq``, ``status`` and the named columns."""
    kept = _kept(spark, state_dir, "outcomes", OUTCOMES).select("batch", "seq", "status", *columns)
    outcomes = materialize(_newest(kept, "seq"))
    last = FO.last_journal_id(spark.read.schema(JOURNAL).parquet(journal_path))
    accepted = F.col("status").isin(*ACCEPTED_STATUS)
    ranked = block_rank(outcomes.filter(accepted), "seq").withColumn("journalid", F.col("rank") + last).drop("rank")
    return ranked, outcomes.filter(~accepted).withColumn("journalid", F.lit(None).cast("long"))


def stream_outcomes(spark: SparkSession, journal_path: str, state_dir: str) -> DataFrame:
    """(seq, op, status, journalid) of every command applied so far."""
    ranked, others = _numbered(spark, journal_path, state_dir, ["op"])
    return ranked.unionByName(others).select("seq", "op", "status", "journalid")


def stream_catalog(spark: SparkSession, catalog_path: str, state_dir: str) -> DataFrame:
    """The catalog after all commands applied so far."""
    catalog = spark.read.schema(FILE).parquet(catalog_path)
    states = _newest(_kept(spark, state_dir, "states", FILE), "fileuid")
    untouched = catalog.join(states.select(F.lower("fileuid").alias("key")), F.lower("fileuid") == F.col("key"), "left_anti")
    return untouched.select(*FILE_COLUMNS).unionByName(states.select(*FILE_COLUMNS))


def stream_journal(spark: SparkSession, journal_path: str, state_dir: str) -> DataFrame:
    """Every journal entry that the commands applied so far have written."""
    columns = JOURNAL.names
    return _numbered(spark, journal_path, state_dir, [c for c in columns if c != "journalid"])[0].select(*columns)
