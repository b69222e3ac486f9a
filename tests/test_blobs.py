"""Multipart uploads and the object store."""

import hashlib

import pytest

from synclog.operators import chunks as C
from synclog.operators import multipart as M
from synclog.sources import objects as O

U = "u-test"


def test_split_then_join_gives_the_object_back(spark):
    # Made-up objects, one empty and one shorter than the part count.
    objs = spark.createDataFrame([("a", b"hello world!"), ("b", b""), ("c", b"xy"), ("d", bytes(range(256)) * 3)],
                                 "name string, data binary")
    parts = M.multipart_split(objs, 3).collect()
    by = {}
    for r in parts:
        by.setdefault(r["name"], []).append(r)
    for name, data in [("a", b"hello world!"), ("b", b""), ("c", b"xy"), ("d", bytes(range(256)) * 3)]:
        ps = sorted(by[name], key=lambda r: r["part"])
        assert [p["part"] for p in ps] == [1, 2, 3]
        assert b"".join(bytes(p["data"]) for p in ps) == data
        assert all(p["etag"] == hashlib.md5(bytes(p["data"])).hexdigest() for p in ps)
    assert M.multipart_split(objs, 1).count() == 0


def _events(spark, rows):
    return spark.createDataFrame(rows, "seq long, event_time long, uploadid string, name string, action string, "
                                       "numparts int, manifest array<struct<part:int,etag:string>>")


def test_replay_statuses(spark):
    p1, p2 = b"x" * 300, b"y" * 10
    e1, e2 = hashlib.md5(p1).hexdigest(), hashlib.md5(p2).hexdigest()
    parts = spark.createDataFrame([(U, 1, p1, e1), (U, 2, p2, e2), (U, 2, p2, e2)],
                                  "uploadid string, part int, data binary, etag string")
    ev = _events(spark, [
        (1, 1, "u-none", "n", "complete", None, [(1, e1)]),
        (2, 2, U, "obj", "start", 1, None),
        (3, 3, U, "obj", "start", 2, None),
        (4, 4, U, "obj", "complete", None, [(1, e1), (1, e1)]),
        (5, 5, U, "obj", "complete", None, [(1, e1), (2, "0" * 32)]),
        (6, 6, U, "obj", "complete", None, []),
        (7, 7, U, "obj", "complete", None, [(1, e1), (2, e2)]),
        (8, 8, U, "obj", "abort", None, None),
    ])
    st = {r["seq"]: r["status"] for r in M.replay_uploads(ev, parts, 256).collect()}
    assert st == {1: 404, 2: 422, 3: 200, 4: 400, 5: 400, 6: 400, 7: 200, 8: 404}
    done = {r["seq"]: r for r in M.multipart_complete(ev, parts, 256).collect()}
    assert done[7]["size"] == 310 and done[7]["sha256"] == hashlib.sha256(p1 + p2).hexdigest().upper()
    small = {r["seq"]: r["status"] for r in M.replay_uploads(ev, parts, 400).collect()}
    assert small[7] == 400
    status = {r["uploadid"]: r["state"] for r in M.upload_session_status(ev, parts, 256).collect()}
    assert status == {U: "completed", "u-none": "unknown"}
    assert M.aborted_parts_removed(ev, parts, 256).count() == 3
    assert M.aborted_parts_removed(ev, parts).count() == 0
    ev2 = _events(spark, [(1, 1, U, "obj", "start", 2, None), (2, 2, U, "obj", "abort", None, None)])
    assert M.aborted_parts_removed(ev2, parts).count() == 0
    assert {r["seq"]: r["parts_dropped"] for r in M.multipart_abort(ev2, parts).collect()} == {2: 2}


def test_object_put_last_write_wins(spark):
    objs = spark.createDataFrame([("a", b"1"), ("b", b"2")], "name string, data binary")
    written = spark.createDataFrame([("b", b"3"), ("c", b"4")], "name string, data binary")
    out = {r["name"]: bytes(r["data"]) for r in O.object_put(objs, written).collect()}
    assert out == {"a": b"1", "b": b"3", "c": b"4"}
    left = {r["name"] for r in O.object_delete(objs, spark.createDataFrame([("A",), ("a",)], "n string")).collect()}
    assert left == {"b"}


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_chunks_join_to_the_object_and_its_hash(spark, chunk_bytes):
    # Made-up uploads: parts of uneven sizes (one stored twice), one of two empty parts, one of a single byte.
    bodies = {1: [bytes(range(256)), b"", b"ab" * 9, b"z"], 2: [b"", b""], 3: [b"q"]}
    etag = lambda data: hashlib.md5(data).hexdigest()
    stored = [(f"u{seq}", i, data, etag(data)) for seq, parts in bodies.items() for i, data in enumerate(parts, 1)]
    parts = spark.createDataFrame(stored + stored[:1], "uploadid string, part int, data binary, etag string")
    completes = spark.createDataFrame([(seq, f"u{seq}", [(i, etag(data)) for i, data in enumerate(ps, 1)][::-1]) for seq, ps in bodies.items()],
                                      "seq long, uploadid string, manifest array<struct<part:int,etag:string>>")
    pieces = M.listed_pieces(completes, parts)
    chunks = C.joined(C.cut(pieces, chunk_bytes, "seq"), "seq")
    rows = chunks.orderBy("seq", "chunk").collect()
    for seq, ps in bodies.items():
        whole = b"".join(ps)
        mine = [r for r in rows if r["seq"] == seq]
        assert [bytes(r["data"]) for r in mine] == [whole[i:i + chunk_bytes] for i in range(0, max(len(whole), 1), chunk_bytes)]
        assert [r["chunk"] for r in mine] == list(range(1, len(mine) + 1))
    want = {seq: (len(b"".join(ps)), hashlib.sha256(b"".join(ps)).hexdigest().upper()) for seq, ps in bodies.items()}
    for source in (pieces, chunks):
        assert {r["seq"]: (r["object_size"], r["object_sha256"]) for r in C.digests(source, "seq").collect()} == want
