"""Upkeep jobs: laws of the compacted journal, worked cases, and their reference SQL."""

import pytest
from conftest import duck_rows, same_rows

from synclog.operators import upkeep as U
from synclog.operators.journal import journal_changes_decode, journal_latest
from synclog.plans import upkeep_jobs
from synclog.plans.reference_sql import statement
from synclog.schemas import EMPTY_SHA, TABLES
from synclog.sources.tables import read_table

DEVICES = [f"{i}b7e1c52-8d0f-4a3e-9c1a-5d2f6b7a8c9d" for i in range(3)]


def journal_of(spark, rows):
    """Entries made up for a test: (journalid, file, device, changes)."""
    return spark.createDataFrame([(i, f, DEVICES[0], d, c, i) for i, f, d, c in rows], TABLES["change_journal"])


@pytest.mark.parametrize("job", ["account_storage_usage", "journal_compact", "restore_plan", "unused_content_sweep"])
def test_reference_sql(spark, sf001, job):
    got = getattr(upkeep_jobs, job)(spark, sf001).collect()
    assert got and same_rows(got, duck_rows(sf001, statement(job)))


def test_compaction_keeps_every_latest_answer(spark):
    a, b, c = DEVICES
    whole = journal_of(spark, [(1, "f", a, "{}"), (2, "f", b, "{}"), (3, "f", a, "{}"), (4, "f", c, "{}"), (5, "f", c, "{}"), (6, "g", a, "{}")])
    small = U.journal_compact(whole, 4)
    assert sorted(r["journalid"] for r in small.collect()) == [3, 5, 6]
    assert same_rows(U.journal_compact(small, 4).collect(), small.collect())
    for cursor in range(6):
        for device in DEVICES:
            before, after = (journal_latest(j, cursor, device, account=a).collect() for j in (whole, small))
            assert same_rows(before, after)


def test_restore_plan_reads_deltas_up_to_the_entry(spark):
    journal = journal_of(spark, [
        (1, "f", DEVICES[0], '{"checksum":"AA"}'), (2, "f", DEVICES[0], '{"isdeleted":true}'), (3, "f", DEVICES[0], '{"checksum":"BB"}'),
        (4, "g", DEVICES[0], "[1]"), (5, "h", DEVICES[0], f'{{"checksum":"{EMPTY_SHA}"}}'), (9, "i", DEVICES[0], "{}")])
    objects = spark.createDataFrame([("AA", b"x")], TABLES["blob_objects"])
    plan = U.restore_plan(journal, spark.createDataFrame([], TABLES["file_catalog"]), objects, 5)
    rows = {r["fileuid"]: tuple(r)[1:] for r in plan.collect()}
    assert rows == {"f": (3, False, "BB", True, False), "g": (4, False, None, True, False), "h": (5, False, EMPTY_SHA, True, True)}
    assert {r["fileuid"]: r["deleted"] for r in U.restore_plan(journal, spark.createDataFrame([], TABLES["file_catalog"]), objects, 2).collect()} == {"f": True}


def test_swept_content_is_gone_from_both_published_tables(spark, sf001, tmp_path):
    removed = {r["name"] for r in upkeep_jobs.unused_content_sweep(spark, sf001, str(tmp_path / "out")).collect()}
    stored = next((tmp_path / "out").rglob("objects")).parent
    for table, source in (("objects", "blob_objects"), ("contents", "content_registry")):
        before = {r["name"] for r in read_table(spark, sf001, source).select("name").collect()}
        assert {r["name"] for r in spark.read.parquet(str(stored / table)).select("name").collect()} == before - removed


def test_the_last_value_of_a_repeated_key_counts(spark):
    row = journal_changes_decode(journal_of(spark, [(1, "f", DEVICES[0], '{"checksum":"A","createtime":"7","checksum":"B"}')])).first()
    assert (row["checksum"], row["createtime"]) == ("B", 7)
