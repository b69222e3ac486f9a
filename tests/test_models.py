"""Jobs without reference SQL, checked against plain-Python models over whole tables."""

import pyarrow.parquet as pq
import pytest
from serial_model import decode_request, upsert_touch

from synclog.operators import files as FO
from synclog.schemas import FILE, FILE_COMMANDS, RAW_REQUESTS
from synclog.sources.requests import request_decode


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_upsert_touch_equals_model(spark, data_root, which):
    d = f"{data_root}/{which}"
    cat = pq.read_table(f"{d}/file_catalog.parquet").to_pylist()
    cmds = pq.read_table(f"{d}/file_commands.parquet").to_pylist()
    want = upsert_touch(cat, cmds)
    got = FO.file_upsert_touch(spark.read.schema(FILE).parquet(f"{d}/file_catalog.parquet"),
                               spark.read.schema(FILE_COMMANDS).parquet(f"{d}/file_commands.parquet")).collect()
    got = {r["fileuid"].lower(): r.asDict() for r in got}
    assert set(got) == set(want)
    for k, row in want.items():
        g = dict(got[k], fileuid=got[k]["fileuid"].lower())
        assert g == dict(row, fileuid=k), k


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_request_decode_equals_model(spark, data_root, which):
    d = f"{data_root}/{which}"
    raw = pq.read_table(f"{d}/raw_requests.parquet").to_pylist()
    got = {r["seq"]: r for r in request_decode(spark.read.schema(RAW_REQUESTS).parquet(f"{d}/raw_requests.parquet")).collect()}
    bad = []
    for r in raw:
        op, arg, status, fields, dropped = decode_request(r["route"], r["content_type"], r["body"])
        g = got[r["seq"]]
        if (g["op"], g["path_arg"], g["status"], dict(g["fields"]), list(g["dropped"])) != (op, arg, status, fields, dropped):
            bad.append((r["seq"], r["route"], r["content_type"], r["body"][:80], (g["op"], g["status"], dict(g["fields"])),
                        (op, status, fields)))
    assert bad == []
