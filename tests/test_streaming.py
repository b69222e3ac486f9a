"""Streams equal their batch jobs, also across a restart."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from synclog.operators import files as FO
from synclog.operators import journal as J
from synclog.schemas import FILE_COMMANDS
from synclog.streaming import commands as SC
from synclog.streaming import follow as SF


def _split_copy(spark, src, folder, pieces):
    """Write the command log into several files, each a seq range, to feed several batches."""
    df = spark.read.parquet(src)
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // pieces + 1
    for i in range(pieces):
        lo = bounds[0] + i * step
        df.filter((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
        for f in os.listdir(os.path.join(folder, f"p{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(folder, f"p{i}", f), os.path.join(folder, f"cmd-{i:03d}.parquet"))


@pytest.mark.parametrize("arrival", [[0, 1, 2], [2, 0, 1]])
def test_command_stream_equals_batch_in_any_order_across_restarts(spark, sf001, tmp_path, arrival):
    src, pieces = tmp_path / "in", tmp_path / "pieces"
    src.mkdir(), pieces.mkdir()
    _split_copy(spark, os.path.join(sf001, "file_commands.parquet"), str(pieces), 3)
    cat, jr = os.path.join(sf001, "file_catalog.parquet"), os.path.join(sf001, "change_journal.parquet")
    state = str(tmp_path / "state")
    for turn in arrival:  # one file per run of the stream
        shutil.copy(pieces / f"cmd-{turn:03d}.parquet", src)
        SC.start_command_stream(spark, str(src), cat, state, str(tmp_path / "ckpt"), file_glob="cmd-*.parquet", available_now=True).awaitTermination()
    streamed = {r["seq"]: (r["status"], r["journalid"]) for r in SC.stream_outcomes(spark, jr, state).collect()}
    outcomes, batch, accepted = FO.batch_statuses(
        spark.read.parquet(cat), spark.read.parquet(os.path.join(sf001, "file_commands.parquet")), spark.read.parquet(jr))
    assert streamed == {r["seq"]: (r["status"], r["journalid"]) for r in outcomes.collect()}
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(SC.stream_catalog(spark, cat, state)) == rows(batch.snapshot)
    entries = FO.journal_entries(accepted)
    assert rows(SC.stream_journal(spark, jr, state).select(*entries.columns)) == rows(entries)


def test_first_batch_is_not_shuffled_to_join_earlier_ones(spark, tmp_path):
    earlier = SC._kept(spark, str(tmp_path / "state"), "commands", FILE_COMMANDS)
    fresh = spark.range(9).toDF("seq").join(earlier.select("seq"), "seq", "left_anti")
    assert "Join" not in fresh._jdf.queryExecution().optimizedPlan().toString()
    assert fresh.count() == 9


def test_follow_equals_latest_per_file(spark, sf001):
    work = tempfile.mkdtemp(prefix="synclog-follow-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for _ in range(2):
        SF.start_follow(spark, sf001, out, ckpt, 1000, [], file_glob="change_journal.parquet", available_now=True).awaitTermination()
    got = {r["fileuid"]: r["journalid"] for r in SF.followed(spark, out).collect()}
    journal = spark.read.parquet(os.path.join(sf001, "change_journal.parquet"))
    want = {r["fileuid"]: r["journalid"] for r in J.journal_high_water(journal, 1000).collect()}
    assert got == want
