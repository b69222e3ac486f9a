"""Published outputs, streams over folder tables, and worked cases of decoding and account rules."""

import pytest
from pyspark.sql import functions as F

from synclog.operators.accounts import apply_account_commands
from synclog.operators.journal import journal_changes_decode
from synclog.plans import file_jobs
from synclog.plans.publish import published
from synclog.schemas import TABLES
from synclog.sources.requests import request_decode

UID = "0b7e1c52-8d0f-4a3e-9c1a-5d2f6b7a8c9d"


def test_a_run_is_published_once_and_whole(spark, tmp_path):
    good, bad = spark.range(3), spark.range(3).select((F.lit(1) / F.raise_error(F.lit("stop"))).alias("x"))
    with pytest.raises(Exception, match="stop"):
        published(spark, {"a": good, "b": bad}, str(tmp_path / "out"))
    assert published(spark, {"a": good}, str(tmp_path / "out"))["a"].count() == 3
    assert published(spark, {"a": spark.range(9)}, str(tmp_path / "out"))["a"].count() == 3
    # The function stands for costly work, which a published run must not repeat.
    assert published(spark, lambda: pytest.fail("computed again"), str(tmp_path / "out"))["a"].count() == 3


def test_account_insert_needs_its_fields_and_keeps_whole_numbers(spark):
    big = 9_007_199_254_740_993
    account = dict(accountuid=UID, rootfileuid=UID, email="a@example.com", displayname="A", password="x", isdeleted=False, logintime=None, changetime=None, createtime=5)
    row = lambda schema, **given: tuple(given.get(f.name) for f in schema.fields)
    registry = spark.createDataFrame([row(TABLES["account_registry"], **account)], TABLES["account_registry"])
    schema = TABLES["account_commands"]
    commands = [
        row(schema, seq=1, request_time=9, op="insert", accountuid=UID, email="b@example.com", supplied=["email"]),
        row(schema, seq=2, request_time=9, op="update", accountuid=UID, logintime=big, supplied=["logintime"]),
    ]
    statuses, final = apply_account_commands(registry, spark.createDataFrame(commands, schema))
    assert {r["seq"]: r["status"] for r in statuses.collect()} == {1: 422, 2: 200}
    assert final.first()["logintime"] == big


def test_bad_utf8_in_a_form_is_refused(spark):
    # Deliberately broken percent-encoding, made up for this test.
    bodies = ["checksum=%FF", "checksum=%EF%BF%BD", "checksum=%C3%A9+x"]
    raw = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq long, body string").select(
        "seq", F.current_timestamp().alias("received_at"), F.lit("PUT /files/content").alias("route"),
        F.lit("application/x-www-form-urlencoded").alias("content_type"), "body", F.lit(None).cast("string").alias("ifmatch"))
    got = {r["seq"]: (r["status"], r["fields"].get("checksum")) for r in request_decode(raw).collect()}
    assert got == {0: (400, None), 1: (None, "�"), 2: (None, "é x")}


def test_change_objects_may_follow_a_line_break(spark):
    journal = spark.createDataFrame([(1, '\n {"checksum": "AB"}', 3)], "journalid long, changes string, changetime long")
    assert journal_changes_decode(journal).first()["checksum"] == "AB"
