"""The ordered file command fold: worked case, serial model, validation and jobs."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from conftest import duck_rows
from serial_model import apply as serial_apply

from synclog.operators import files as FO
from synclog.operators import segments
from synclog.operators.file_commands import apply_file_commands, validate_file_commands
from synclog.plans import file_jobs
from synclog.schemas import FILE, FILE_COMMANDS

F1 = "f1f1f1f1-0000-4000-8000-000000000001"
ACC = "acacacac-0000-4000-8000-000000000001"
DEV = "dededede-0000-4000-8000-000000000001"


def sha(b: bytes) -> str:
    return hashlib.sha256(b).hexdigest().upper()


S0, S1, S2 = sha(b""), sha(b"a"), sha(b"b")
A0, A1 = sha(b"{}"), sha(b'{"k":1}')


def cmd(seq, op, **kw):
    row = dict(seq=seq, request_time=100 * seq, op=op, fileuid=F1, accountuid=ACC, deviceuid=DEV, ifmatch=None,
               isdir=None, islink=None, filesize=None, checksum=None, userattr=None, attrhash=None,
               changetime=None, modifytime=None, accesstime=None, createtime=None)
    row.update(kw)
    return row


def life(spark):
    cmds = [
        cmd(1, "content", ifmatch=S0, checksum=S1, filesize=1),
        cmd(2, "create"),
        cmd(3, "create"),
        cmd(4, "content", ifmatch=S0, checksum=S1, filesize=1),
        cmd(5, "content", ifmatch=S0, checksum=S2, filesize=1),
        cmd(6, "content", ifmatch=S1.lower(), checksum=S2, filesize=1),
        cmd(7, "attributes", ifmatch=A0, userattr='{"k":1}'),
        cmd(8, "timestamps"),
        cmd(9, "timestamps", accesstime=5),
        cmd(10, "delete"),
        cmd(11, "delete"),
        cmd(12, "create"),
    ]
    return spark.createDataFrame([], FILE), spark.createDataFrame(cmds + [cmds[4]], FILE_COMMANDS)


def test_one_files_life(spark):
    catalog, cmds = life(spark)
    outcomes, _, with_ids = FO.batch_statuses_from(catalog, cmds, 0)
    got = {r["seq"]: r for r in outcomes.collect()}
    assert [got[s]["status"] for s in range(1, 13)] == [404, 201, 409, 200, 412, 412, 200, 422, 200, 200, 404, 201]
    assert [got[s]["journalid"] for s in (2, 4, 7, 9, 10, 12)] == [1, 2, 3, 4, 5, 6]
    assert got[2]["checksum"] == S0 and got[2]["attrhash"] == A0 and got[2]["changetime"] == 200
    assert got[4]["changetime"] == 400 and got[4]["modifytime"] == 400
    assert got[7]["attrhash"] == A1 and got[7]["changetime"] == 700
    assert got[9]["changetime"] == 900 and got[9]["accesstime"] == 5
    assert got[10]["changetime"] == 900 and got[10]["isdeleted"] is True
    assert got[12]["checksum"] == S1 and got[12]["attrhash"] == A1 and got[12]["createtime"] == 200
    journal = {r["journalid"]: r for r in FO.journal_entries(with_ids).collect()}
    assert journal[5]["changes"] == '{"isdeleted":true}' and journal[5]["changetime"] == 900
    assert journal[4]["changes"] == '{"changetime":900,"accesstime":5}'
    assert journal[1]["changes"] == f'{{"checksum":"{S0}","attrhash":"{A0}","changetime":200,"createtime":200}}'


def test_hot_file_segments_match_single_pass(spark):
    catalog, cmds = life(spark)
    one = {r["seq"]: tuple(r) for r in apply_file_commands(catalog, cmds).outcomes.collect()}
    seg = {r["seq"]: tuple(r) for r in apply_file_commands(catalog, cmds, segment_size=3).outcomes.collect()}
    assert one == seg
    tiny = {r["seq"]: tuple(r) for r in apply_file_commands(catalog, cmds, segment_size=1).outcomes.collect()}
    assert one == tiny


def test_validation_reports_every_field(spark):
    # Made-up malformed commands.
    rows = [
        cmd(1, "content", fileuid="bad", deviceuid=" " + DEV, ifmatch="xyz"),
        cmd(2, "attributes", ifmatch=A0, userattr="{} x"),
        cmd(3, "attributes", ifmatch=A0, userattr="'a'"),
        cmd(4, "timestamps"),
        cmd(5, "delete", checksum="not-a-hash"),
        cmd(6, "create", userattr="[1, 2]", fileuid=F1.upper()),
        cmd(7, "create", userattr="12"),
        cmd(8, "create", userattr='{"a":1,"a":2}'),
        cmd(9, "create", userattr='{"a":NaN}'),
        cmd(10, "create", userattr=' [{"a": "\u00e9"}] '),
    ]
    out = {r["seq"]: r for r in validate_file_commands(spark.createDataFrame(rows, FILE_COMMANDS)).collect()}
    assert out[1]["errors"] == ["checksum", "deviceuid", "filesize", "fileuid", "ifmatch"]
    assert out[2]["errors"] == ["userattr"] and out[3]["errors"] == ["userattr"]
    assert out[4]["errors"] == ["changetime"] and out[4]["status"] == 422
    assert out[5]["errors"] == [] and out[5]["status"] is None
    assert out[6]["errors"] == []
    assert out[7]["errors"] == ["userattr"]
    assert out[8]["errors"] == [] and out[9]["errors"] == ["userattr"] and out[10]["errors"] == []


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("segment", [8192, 150, 16])
def test_fold_equals_serial_model(spark, data_root, which, segment):
    d = f"{data_root}/{which}"
    cat = pq.read_table(f"{d}/file_catalog.parquet").to_pylist()
    cmds = pq.read_table(f"{d}/file_commands.parquet").to_pylist()
    expected, final = serial_apply(cat, cmds)
    res = apply_file_commands(spark.read.parquet(f"{d}/file_catalog.parquet"),
                              spark.read.schema(FILE_COMMANDS).parquet(f"{d}/file_commands.parquet"), segment_size=segment)
    got = {r["seq"]: r for r in res.outcomes.collect()}
    assert len(got) == len(expected)
    for s, (status, row, _) in expected.items():
        assert got[s]["status"] == status, s
        if row is not None:
            for f, v in row.items():
                if f != "fileuid":
                    assert got[s][f] == v, (s, f)
    snap = {r["fileuid"]: r.asDict() for r in res.snapshot.collect()}
    assert {k.lower(): v for k, v in final.items()} == {k.lower(): v for k, v in snap.items()}


def test_segment_summary_is_exact_and_reads_each_command_a_few_times():
    reads = 0

    class Command(dict):
        def __getitem__(self, field):
            nonlocal reads
            reads += 1
            return super().__getitem__(field)

    rng = random.Random(7)
    for size, values in [(12, "abc")] * 50 + [(3000, range(3000))]:
        ops = rng.choices(["content", "create", "delete"] if size < 99 else ["content"], [8, 1, 1] if size < 99 else None, k=size)
        rows = [Command(op=op, ifmatch=rng.choice(values), checksum=rng.choice([None, *values] if op == "create" else values)) for op in ops]
        for entry in segments.ENTRIES if size < 99 else "L":
            live, kind, _ = segments.trajectory(ops, entry)
            reads = 0
            probes, same, default = segments.symbolic("cs", rows, live, kind)
            assert reads <= 6 * size
            for start in [*values, "other"] if size < 99 else ["other", 5]:
                value = start
                for r, is_live, k in zip(rows, live, kind):
                    if k == "ins":
                        value = r["checksum"] or S0
                    elif k == "rev":
                        value = r["checksum"] or value
                    elif r["op"] == "content" and is_live and r["ifmatch"] == value:
                        value = r["checksum"]
                assert probes.get(start, start if same else default) == value


def test_repeat_delete_flag(spark):
    catalog, _ = life(spark)
    cmds = spark.createDataFrame([cmd(1, "create"), cmd(2, "delete"), cmd(3, "delete")], FILE_COMMANDS)
    plain = {r["seq"]: r["status"] for r in FO.file_soft_delete(catalog, cmds).collect()}
    again = {r["seq"]: r["status"] for r in FO.file_soft_delete(catalog, cmds, repeat_ok=True).collect()}
    assert plain == {2: 404, 3: 404}
    again_all = {r["seq"]: r["status"] for r in apply_file_commands(catalog, cmds, repeat_ok=True).outcomes.collect()}
    assert again_all == {1: 201, 2: 200, 3: 200} and again == {2: 404, 3: 404}


def test_summary_counts_journal_entries(spark, sf001):
    rows = file_jobs.command_status_summary(spark, sf001).collect()
    total = sum(r["commands"] for r in rows)
    entries = sum(r["journal_entries"] for r in rows)
    applied = file_jobs.journal_append(spark, sf001).count()
    assert total == file_jobs.file_command_validate(spark, sf001).count()
    assert entries == applied


def test_journal_ids_continue_and_are_dense(spark, sf001):
    ids = sorted(r["journalid"] for r in file_jobs.journal_append(spark, sf001).collect())
    last = duck_rows(sf001, "SELECT max(journalid) FROM change_journal")[0][0]
    assert ids == list(range(last + 1, last + 1 + len(ids)))


def test_snapshot_capture_rules(spark):
    from synclog.operators.files import snapshot_change_capture

    cols = "fileuid string, accountuid string, isdeleted boolean, checksum string, attrhash string, changetime long"
    old = spark.createDataFrame([("a", "o", False, "1", "x", 1), ("b", "o", True, "2", "y", 1), ("c", "o", False, "3", "z", 1)], cols)
    new = spark.createDataFrame([("a", "o", False, "1", "x", 2), ("b", "o", False, "2", "y", 2), ("c", "o", True, "3", "z", 1),
                                 ("d", "o", False, "4", "w", 3)], cols)
    out = {r["fileuid"]: r["inserted"] for r in snapshot_change_capture(old, new).collect()}
    assert out == {"b": False, "d": True}


def test_attr_hash_sql_function(spark):
    from synclog.functions.sql import register_sql_functions

    register_sql_functions(spark)
    assert spark.sql("SELECT attr_hash('{}') AS h").first()["h"] == A0


def test_guarded_replace_segments_match_single_pass(spark):
    from synclog.operators.legacy import file_replace_guarded

    h = [sha(bytes([i])) for i in range(4)]
    files = spark.createDataFrame(
        [(F1, ACC, False, False, False, 0, h[0], "{}", A0, 1, None, None, 1, False, [h[0]])],
        "fileuid string, accountuid string, isdir boolean, islink boolean, isdeleted boolean, filesize long, "
        "filehash string, userattr string, attrhash string, changetime long, modifytime long, accesstime long, "
        "createtime long, ishidden boolean, fileblocks array<string>")
    # Made-up replace requests racing on one file, with stale and missing previous hashes.
    guards = [(h[0], A0), (h[0], A0), (h[1], A1), (None, None), (h[1], sha(b"{}")), (h[2], A0), (h[1], A0)]
    rows = []
    for i, (pf, pa) in enumerate(guards * 3):
        rows.append((i + 1, 10 * (i + 1), F1, ACC, None, None, None, h[(i % 3) + 1], '{"k":1}' if i % 2 else None,
                     None, None, None, None, pf, pa))
    rows.append((100, 1000, "f2f2f2f2-0000-4000-8000-000000000002", ACC, None, None, None, None, None,
                 None, None, None, None, None, None))
    cmds = spark.createDataFrame(rows, "seq long, request_time long, fileuid string, accountuid string, isdir boolean, "
                                       "islink boolean, filesize long, filehash string, userattr string, changetime long, "
                                       "modifytime long, accesstime long, createtime long, prevfilehash string, prevattrhash string")
    one = {r["seq"]: tuple(r) for r in file_replace_guarded(files, cmds).collect()}
    statuses = sorted({v[2] for v in one.values()})
    assert statuses == [200, 201, 412]
    for k in (5, 2, 1):
        assert {r["seq"]: tuple(r) for r in file_replace_guarded(files, cmds, segment_size=k).collect()} == one
