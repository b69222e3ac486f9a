"""Decoding raw requests."""

import pytest
from synclog.schemas import RAW_REQUESTS
from synclog.sources.requests import file_command_ingest, request_decode

UID = "11111111-2222-4333-8444-555555555555"


def test_decode_routes_and_bodies(spark):
    import datetime

    t = datetime.datetime(2026, 1, 1, 0, 0, 1, 900000, tzinfo=datetime.timezone.utc)
    # Made-up requests: JSON, form with repeats and percent-encoding, junk and unknown types.
    rows = [
        (1, t, "PUT /files/create", "application/json", '{"fileuid":"%s","isdir":true,"x":1,"userattr":{"a": [1, 2]}}' % UID, None),
        (2, t, "PUT /files/content", "application/x-www-form-urlencoded", "fileuid=%s&filesize=12&fileuid=b&note=a+b%%21" % UID, "ABC"),
        (3, t, "POST /journal/latest/42", "application/json", "{} x", None),
        (4, t, "PUT /accounts/update/%s" % UID, "text/plain", "{}", None),
        (5, t, "PUT /files/timestamps", "application/x-www-form-urlencoded", "fileuid=%zz", None),
        (6, t, "POST /journal/7", "application/json; charset=utf-8", '{"deviceuid":"d"}', None),
    ]
    out = {r["seq"]: r for r in request_decode(spark.createDataFrame(rows, RAW_REQUESTS)).collect()}
    assert out[1]["op"] == "create" and out[1]["status"] is None
    assert out[1]["fields"] == {"fileuid": UID, "isdir": "true", "userattr": '{"a":[1,2]}'}
    assert out[1]["dropped"] == ["x"]
    assert out[2]["fields"] == {"fileuid": '["%s","b"]' % UID, "filesize": "12"} and out[2]["dropped"] == ["note"]
    assert out[2]["ifmatch"] == "ABC"
    assert out[3]["op"] == "latest" and out[3]["path_arg"] == "42" and out[3]["status"] == 400
    assert out[4]["op"] == "account_update" and out[4]["path_arg"] == UID and out[4]["status"] == 400
    assert out[5]["status"] == 400 and out[5]["fields"] == {}
    assert out[6]["op"] == "tail" and out[6]["path_arg"] == "7" and out[6]["fields"] == {"deviceuid": "d"}
    typed = {r["seq"]: r for r in file_command_ingest(spark.createDataFrame(rows, RAW_REQUESTS)).collect()}
    assert set(typed) == {1, 2, 5}
    assert typed[1]["isdir"] is True and typed[1]["request_time"] == 1767225601 and typed[1]["status"] is None
    assert typed[2]["filesize"] == 12 and typed[5]["status"] == 400 and typed[5]["errors"] == ["body"]
