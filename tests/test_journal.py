"""Sync reads: worked cases on small built journals, and the jobs against their SQL."""

import pytest
from conftest import duck_rows, same_rows
from pyspark.sql import functions as F

from synclog.operators import journal as J
from synclog.plans import journal_jobs
from synclog.plans.reference_sql import statement

A = "aaaaaaaa-0000-0000-0000-000000000001"
D1 = "dddddddd-0000-0000-0000-000000000001"
D2 = "dddddddd-0000-0000-0000-000000000002"
X = "f0000000-0000-0000-0000-00000000000a"
Y = "f0000000-0000-0000-0000-00000000000b"
Z = "f0000000-0000-0000-0000-00000000000c"


@pytest.fixture(scope="module")
def journal(spark):
    rows = [(1, X, A, D1), (2, X, A, D2), (3, Y, A, D2), (4, X, A, D1), (5, Y, A, D2), (6, Z, A, D1)]
    return spark.createDataFrame(
        [(i, f, a, d, "{}", 100 * i) for i, f, a, d in rows],
        "journalid long, fileuid string, accountuid string, deviceuid string, changes string, changetime long",
    )


def ids(df):
    return sorted(r["journalid"] for r in df.collect())


def test_tail_is_newest_not_next(journal):
    assert ids(J.journal_tail(journal, 0, D1, A)) == [2, 3, 5]
    tail = J.journal_tail(journal, 0, D1, A, limit=2).orderBy("rank").collect()
    assert [(r["journalid"], r["rank"]) for r in tail] == [(3, 1), (5, 2)]


def test_latest_filters_device_first(journal):
    assert ids(J.journal_latest(journal, 0, D1, A)) == [2, 5]
    assert ids(J.journal_latest(journal, 2, D1, A)) == [5]
    assert ids(J.journal_latest(journal, 0, D2, files=[X])) == [4]
    assert ids(J.journal_latest(journal, 0, D2, files=[X.upper(), X])) == [4]


def test_scope_is_required(journal):
    assert J.journal_latest(journal, 0, D1).count() == 0
    assert J.journal_tail(journal, 0, D1).count() == 0
    assert J.request_status(0, D1) == 422
    assert J.request_status(-1, D1, A) == 422
    assert J.request_status(0, "bad", A) == 422


def test_high_water_and_snapshot(spark, journal):
    assert ids(J.journal_high_water(journal, 0)) == [4, 5, 6]
    catalog = spark.createDataFrame([(X, A, False), (Y, A, True)], "fileuid string, accountuid string, isdeleted boolean")
    snap = {r["journalid"]: r for r in J.changed_files_snapshot(journal, catalog, 0).collect()}
    assert sorted(snap) == [4, 5, 6]
    assert snap[5]["isdeleted"] is True
    assert snap[6]["fileuid"] is None and snap[6]["accountuid"] is None


def test_history_ranks_per_file(journal):
    rows = J.file_history(journal, [X]).orderBy("journalid").collect()
    assert [(r["journalid"], r["rank"]) for r in rows] == [(1, 1), (2, 2), (4, 3)]


def test_history_rank_crosses_blocks(spark):
    from synclog.operators.ranking import block_rank

    df = spark.range(0, 50).select((F.col("id") * 7).alias("journalid"), F.lit("k").alias("fileuid"))
    got = block_rank(df, "journalid", ["fileuid"], block=16).orderBy("journalid").collect()
    assert [r["rank"] for r in got] == list(range(1, 51))


def test_changes_decode_reads_both_time_forms(spark):
    # Made-up deltas: quoted and numeric times, a wrong type, and junk.
    rows = [(1, '{"changetime":"1767225600","checksum":"AB"}', 5), (2, '{"changetime":1767225601,"isdeleted":true}', 6),
            (3, '{"changetime":1.5,"checksum":3}', 7), (4, "not json", 8), (5, '{"a":1} x', 9)]
    df = spark.createDataFrame(rows, "journalid long, changes string, changetime long")
    out = {r["journalid"]: r for r in J.journal_changes_decode(df).collect()}
    assert out[1]["delta_changetime"] == 1767225600 and out[1]["checksum"] == "AB"
    assert out[2]["delta_changetime"] == 1767225601 and out[2]["isdeleted"] is True
    assert out[3]["delta_changetime"] is None and out[3]["checksum"] is None
    assert out[4]["delta_changetime"] is None and out[4]["entry_changetime"] == 8
    assert out[5]["delta_changetime"] is None


def test_fanout_equals_single_requests(spark, journal):
    reqs = spark.createDataFrame(
        [(1, "tail", 0, D1, A, None), (2, "latest", 0, D1, A, None), (3, "latest", 0, D2, None, [X]),
         (4, "tail", 0, D1, None, []), (5, "tail", -1, D1, A, None)],
        "request_id long, mode string, cursor long, deviceuid string, accountuid string, fileuids array<string>",
    )
    out = J.sync_fanout(journal, reqs).collect()
    by = {}
    for r in out:
        by.setdefault(r["request_id"], []).append(r["journalid"])
    assert sorted(by[1]) == ids(J.journal_tail(journal, 0, D1, A))
    assert sorted(by[2]) == ids(J.journal_latest(journal, 0, D1, A))
    assert sorted(by[3]) == ids(J.journal_latest(journal, 0, D2, files=[X]))
    assert 4 not in by and 5 not in by
    status = {r["request_id"]: r["status"] for r in J.sync_request_status(reqs).collect()}
    assert status == {1: None, 2: None, 3: None, 4: 422, 5: 422}


def test_fanout_joins_few_entries_of_a_hot_file_and_loses_no_answer(spark):
    # Long runs by one device, so that leaving it out reaches far back.
    rows = [(i, X if i % 3 else Y, A, (D1, D2, X)[(i // 40 + i // 7 % 2) % 3], "{}", i) for i in range(1, 400)]
    journal = spark.createDataFrame(rows, "journalid long, fileuid string, accountuid string, deviceuid string, changes string, changetime long")
    keyed = journal.withColumns({"__f": F.col("fileuid"), "__d": F.col("deviceuid")})
    assert J._answer_entries(keyed, ["__f"], 5).groupBy("__f").count().agg(F.max("count")).first()[0] <= 10
    scopes = [(A, None), (None, [X]), (None, [X, Y]), (A, [X])]
    asked = [(mode, cursor, d, a, f) for mode in ("tail", "latest") for cursor in (0, 390) for d in (D1, D2, X) for a, f in scopes]
    requests = spark.createDataFrame([(n, *r) for n, r in enumerate(asked)],
                                     "request_id long, mode string, cursor long, deviceuid string, accountuid string, fileuids array<string>")
    want = set()
    for n, (mode, cursor, d, a, files) in enumerate(asked):
        passing = [r for r in rows if r[0] > cursor and r[3] != d and (files is None or r[1] in files)]
        newest = sorted(r[0] for r in passing)[-5:] if mode == "tail" else {r[1]: r[0] for r in passing}.values()
        want |= {(n, i) for i in newest}
    got = [(r["request_id"], r["journalid"]) for r in J.sync_fanout(journal, requests, tail_limit=5).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_cursor_reaches_the_scan(spark, sf001):
    df = journal_jobs.journal_latest(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(journalid" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fanout_has_no_nested_loop(spark, sf001):
    plan = journal_jobs.sync_request_fanout(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_reference_audit_matches_sql(spark, sf001, odd):
    from synclog.plans import ingest_jobs

    for d in (sf001, odd):
        assert same_rows(ingest_jobs.reference_audit_job(spark, d).collect(), duck_rows(d, statement("reference_audit")))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_top_k_partial_aggregation_and_pruning(spark, sf001):
    tail = _plan(journal_jobs.journal_tail(spark, sf001))
    assert "TakeOrderedAndProject" in tail and "GreaterThan(journalid" in tail
    latest = _plan(journal_jobs.journal_latest(spark, sf001))
    assert "partial_max_by" in latest or latest.count("Aggregate") >= 2
    decode = journal_jobs.journal_changes_decode(spark, sf001)._jdf.queryExecution().executedPlan()
    text = decode.toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    scan = _plan(journal_jobs.journal_high_water(spark, sf001))
    assert "ReadSchema: struct<journalid:bigint,fileuid:string>" in scan or "struct<journalid:bigint,fileuid:string>" in scan


def test_audit_and_lookup_plans_have_no_nested_loops(spark, sf001):
    from synclog.plans import file_jobs, ingest_jobs, registry_jobs

    for df in (ingest_jobs.reference_audit_job(spark, sf001), file_jobs.file_lookup(spark, sf001),
               registry_jobs.content_exists(spark, sf001), file_jobs.file_command_validate(spark, sf001)):
        text = _plan(df)
        assert "NestedLoop" not in text and "Cartesian" not in text and "BatchEvalPython" not in text
