"""Appending to the journal: ids are claimed once, also by writers at the same time, and read jobs see the entries."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from synclog.plans import file_jobs, journal_jobs
from synclog.schemas import JOURNAL
from synclog.sources import journal_log


def entries(spark, count, device):
    return spark.createDataFrame([(k, "f", "a", device, "{}", 9) for k in range(1, count + 1)], "journalid long, fileuid string, accountuid string, deviceuid string, changes string, changetime long")


def test_writers_at_the_same_time_never_share_an_id(spark, tmp_path):
    journal = entries(spark, 7, "old").select(*JOURNAL.names)
    with ThreadPoolExecutor(4) as pool:
        runs = list(pool.map(lambda k: journal_log.append(spark, journal, entries(spark, k, f"d{k}"), str(tmp_path)).select("journalid").collect(), range(6)))
    ids = [r[0] for run in runs for r in run]
    assert sorted(ids) == list(range(8, 8 + 15))
    assert all([r[0] for r in sorted(run)] == list(range(min(run)[0], min(run)[0] + k)) for k, run in enumerate(runs) if k)
    stored = journal_log.appended(spark, str(tmp_path))
    assert sorted(r[0] for r in stored.select("journalid").collect()) == sorted(ids)
    assert stored.groupBy("deviceuid").agg(F.count("*").alias("n")).count() == 5


def test_runs_continue_the_journal_that_reads_see(spark, data_root, tmp_path):
    tables, log = f"{data_root}/sf0.001", str(tmp_path / "log")
    first, second = (file_jobs.journal_append(spark, tables, log) for _ in range(2))
    ends = [run.agg(F.min("journalid"), F.max("journalid"), F.count("*")).first() for run in (first, second)]
    last = spark.read.parquet(f"{tables}/change_journal.parquet").agg(F.max("journalid")).first()[0]
    assert ends[0][0] == last + 1 and ends[1][0] == ends[0][1] + 1 and all(b - a + 1 == n for a, b, n in ends)
    before, after = journal_jobs.journal_since(spark, tables), journal_jobs.journal_since(spark, tables, log)
    assert after.count() > before.count() and before.exceptAll(after).count() == 0
