"""Worked cases for the retired layouts, JDBC ranges, and what the multipart checks shuffle."""

import hashlib
import re

import pytest
from conftest import duck_rows, same_rows

from synclog.operators import legacy as L
from synclog.operators import multipart as M
from synclog.plans import legacy_jobs
from synclog.plans.reference_sql import statement
from synclog.schemas import TABLES
from synclog.sources.tables import read_table


def rows_of(spark, table, *rows):
    schema = TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("job", ["file_attrs_filter", "file_tags_filter", "sibling_insert_unique", "metadata_update", "metadata_upsert", "file_replace_guarded"])
def test_reference_sql(spark, odd, job):
    got = getattr(legacy_jobs, job)(spark, odd).collect()
    assert got and same_rows(got, duck_rows(odd, statement(job)))


def test_filters_combine(spark):
    tree = rows_of(spark, "tree_files", dict(fileuid="1", accountuid="a", parentuid="p", userdefinedattr="x", tags="t"),
                   dict(fileuid="2", accountuid="a", deleted=True), dict(fileuid="3", accountuid="b", parentuid="p"))
    assert [tuple(r) for r in L.file_attrs_filter(tree, account="a", parent="p").collect()] == [("1", "x")]
    assert L.file_tags_filter(tree).count() == 3
    assert [tuple(r) for r in L.file_tags_filter(tree, fileuid="1").collect()] == [("1", "t")]


def test_null_parents_collide(spark):
    tree = rows_of(spark, "tree_files", dict(fileuid="1", filename="a", accountuid="x"))
    new = spark.createDataFrame([(1, "a", None, "x"), (2, "b", None, "x"), (3, "b", None, "x"), (4, "a", "p", "x")],
                                "seq long, filename string, parentuid string, accountuid string")
    assert sorted(r["seq"] for r in L.sibling_insert_unique(tree, new).collect()) == [2, 4]


def test_metadata_writes(spark):
    commands = rows_of(
        spark, "tree_commands", dict(seq=1, request_time=10, fileuid="1", tags="new", supplied=["tags"]),
        dict(seq=2, request_time=20, fileuid="1", supplied=["userdefinedattr"]), dict(seq=3, request_time=30, fileuid="2", tags="t", supplied=["tags"]),
        dict(seq=4, request_time=40, fileuid="1", supplied=[]))
    tree = rows_of(spark, "tree_files", dict(fileuid="1", userdefinedattr="u", tags="old"))
    statuses, rows = L.metadata_update(tree, commands)
    assert {r["seq"]: r["status"] for r in statuses.collect()} == {1: 200, 2: 200, 3: 404, 4: 422}
    assert [(r["userdefinedattr"], r["tags"]) for r in rows.collect()] == [(None, "new")]
    side = rows_of(spark, "file_metadata", dict(fileuid="1", userdefinedattr="u", tags="old", creationdate=1))
    after = {r["fileuid"]: tuple(r)[1:] for r in L.metadata_upsert(side, commands.filter("seq < 4")).collect()}
    assert after == {"1": (None, "new", 20, 20), "2": (None, "t", 30, 30)}


def test_fingerprint_is_the_digest_of_the_joined_columns(spark):
    row = spark.createDataFrame(
        [("f", "a", False, True, None, "{}", ["x", "y"], 5, "H", 1, 2, None, 4)],
        "fileuid string, accountuid string, isdir boolean, islink boolean, isdeleted boolean, userattr string, fileblocks array<string>,"
        "filesize long, filehash string, changetime long, modifytime long, accesstime long, createtime long")
    assert L.row_fingerprint(row).first()["fingerprint"] == "\\x" + hashlib.sha1(b"faft{}{x,y}5H124").hexdigest()


@pytest.mark.parametrize("check", [M.multipart_abort, M.multipart_incomplete, M.upload_session_status])
def test_upload_checks_shuffle_no_bytes(spark, sf001, check):
    frame = check(read_table(spark, sf001, "upload_events"), read_table(spark, sf001, "upload_parts"))
    plan = spark._jvm.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan)
    assert shuffled and not any("data#" in columns for columns in shuffled)
