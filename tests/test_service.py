"""The mixed request log: journal reads against a plain count, and typing of account requests."""

import random

from synclog.operators import service as S
from synclog.schemas import TABLES

ID = [f"0b7e1c52-8d0f-4a3e-9c1a-5d2f6b7a8c{i:02d}" for i in range(10)]


def test_journal_reads_see_what_was_written_before_them(spark):
    # Made-up ids: few accounts, devices and files, so that every group has many entries.
    rng = random.Random(5)
    entry = lambda i: (i, ID[rng.randrange(4)], ID[rng.randrange(2)], ID[rng.randrange(3)])
    old = [entry(i) for i in range(1, 41)]
    written = [(*entry(i), 3 * (i - 40)) for i in range(41, 81)]
    requests = [(3 * rng.randrange(45) + 1 + i * 200 * (i % 5 == 0), rng.choice(["tail", "latest"]), rng.randrange(80), ID[rng.randrange(3)].upper(),
                 rng.choice([None, ID[0], ID[1]]), rng.choice([None, [], [ID[0]], [ID[1], ID[2], ID[1]]])) for i in range(120)]
    requests = list({r[0]: r for r in requests}.values())
    columns = "journalid long, fileuid string, accountuid string, deviceuid string"
    journal = spark.createDataFrame([(*e, "{}", 1) for e in old], columns + ", changes string, changetime long")
    asked = spark.createDataFrame(requests, "request_id long, mode string, cursor long, deviceuid string, accountuid string, fileuids array<string>")
    got = {r["request_id"]: r["entries"] for r in S.entries_returned(journal, spark.createDataFrame(written, columns + ", seq long"), asked, 5).collect()}
    want = {}
    for seq, mode, cursor, device, account, files in requests:
        if account is None and not files:
            continue
        seen = old + [e[:4] for e in written if e[4] < seq]
        hits = [f for i, f, a, d in seen if i > cursor and d != device.lower() and account in (None, a) and (not files or f in files)]
        want[seq] = min(5, len(hits)) if mode == "tail" else len(set(hits))
    assert got == want and max(want.values()) == 5


def test_account_values_of_another_type_are_refused(spark):
    whole = {"accountuid": ID[0], "rootfileuid": ID[1], "email": "a@example.com", "displayname": "A", "password": "made up"}
    rows = [
        (1, "account_insert", None, {**whole, "isdeleted": "maybe"}),
        (2, "account_insert", None, {"accountuid": ID[0], "isdeleted": "maybe"}),
        (3, "account_update", ID[0], {"logintime": "99999999999999999999"}),
        (4, "account_update", ID[0], {"logintime": None}),
        (5, "account_update", "x", {"logintime": "soon"}),
    ]
    decoded = spark.createDataFrame([(*r, 7) for r in rows], "seq long, op string, path_arg string, fields map<string,string>, request_time long")
    out = {r["seq"]: r for r in S.account_requests(decoded).collect()}
    # Requests 2 and 5 break the account rules first, which refuse them with 422.
    assert {seq: r["refused"] for seq, r in out.items()} == {1: 409, 2: None, 3: 409, 4: None, 5: None}
    assert out[4]["accountuid"] == ID[0] and out[4]["supplied"] == ["logintime"]
    assert set(TABLES["account_commands"].names) <= set(out[1].asDict())
