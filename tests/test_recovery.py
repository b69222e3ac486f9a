"""Recovery jobs: reference SQL, laws, and worked cases with made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from synclog.operators import recovery as R
from synclog.operators.ranking import last_before
from synclog.plans import recovery_jobs
from synclog.schemas import TABLES
from synclog.sources.tables import read_table

JOBS = ["object_scrub", "journal_repair", "account_erase", "bulk_change_alert", "sync_conflicts"]


def test_last_before_across_blocks(spark):
    rnd = random.Random(3)
    rows = [(k, i, rnd.choice([None, rnd.randrange(99)])) for k in "ab" for i in rnd.sample(range(200), 60)]
    got = last_before(spark.createDataFrame(rows, "k string, i long, v long"), "i", ["k"], {"old": F.col("v")}, block=7)
    for r in got.collect():
        earlier = [(i, v) for k, i, v in rows if k == r["k"] and i < r["i"] and v is not None]
        assert r["old"] == (max(earlier)[1] if earlier else None)
    assert got.count() == len(rows)


def test_a_repaired_journal_needs_no_repair(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    assert recovery_jobs.journal_repair(spark, sf001, log).count() > 0
    assert recovery_jobs.journal_repair(spark, sf001, log).count() == 0


def test_erasing_again_removes_nothing(spark, sf001):
    names = ("account_registry", "file_catalog", "change_journal", "content_registry", "blob_objects")
    tables = [read_table(spark, sf001, t) for t in names]
    removed, left = R.account_erase(*tables)
    per_table = {r["table_name"]: r["count"] for r in removed.groupBy("table_name").count().collect()}
    assert [left[n].count() + per_table.get(n, 0) for n in names] == [t.count() for t in tables]
    assert R.account_erase(*[left[n] for n in names])[0].count() == 0


def test_bursts_end_with_a_longer_pause(spark):
    acts = [(1, 100, "a"), (2, 110, "b"), (3, 120, "b"), (4, 131, "c"), (5, 131, "d"), (6, 86_399, "a"), (7, 86_409, "b"), (8, 86_400, "c")]
    outcomes = spark.createDataFrame([(s, "delete" if f == "b" else "content", 200, f, "x", s + 50) for s, _, f in acts] + [(9, "content", 412, "z", "x", None)],
                                     "seq long, op string, status int, fileuid string, deviceuid string, journalid long")
    commands = spark.createDataFrame([(s, t, "delete" if f == "b" else "content") for s, t, f in acts] * 2 + [(9, 125, "content")], "seq long, request_time long, op string")
    rows = sorted(map(tuple, R.bulk_changes(outcomes, commands, 10, 2).collect()))
    # The last burst runs over midnight, where the blocks of a device's times meet.
    assert rows == [("x", 100, 120, 2, 1, 50), ("x", 131, 131, 2, 0, 53), ("x", 86_399, 86_409, 3, 1, 55)]


def test_damaged_and_unregistered_objects(spark):
    name = "2D711642B726B04401627CA9FBAC32F5C8530FB1903CC4DB02258717921A4881"  # SHA-256 of "x"
    objects = spark.createDataFrame([(name, b"x"), (name.lower(), b"y"), ("notes", b"")], TABLES["blob_objects"])
    found = R.object_scrub(objects, spark.createDataFrame([], TABLES["content_registry"]), spark.createDataFrame([], TABLES["file_catalog"]))
    assert {r["name"]: (r["size"], r["intact"], r["registered_size"], r["files"], r["wrong_size_files"]) for r in found.collect()} == {
        name: (1, True, None, 0, 0), name.lower(): (1, False, None, 0, 0), "notes": (0, None, None, 0, 0)}
