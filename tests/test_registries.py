"""Account and content registries."""

import pyarrow.parquet as pq
import pytest
from conftest import duck_rows, same_rows
from serial_model import apply_accounts

from synclog.operators.accounts import apply_account_commands
from synclog.plans import registry_jobs
from synclog.plans.reference_sql import statement
from synclog.schemas import ACCOUNT, ACCOUNT_COMMANDS

A = "aaaaaaaa-0000-4000-8000-000000000001"
B = "bbbbbbbb-0000-4000-8000-000000000002"
C = "cccccccc-0000-4000-8000-000000000003"
FULL = ["rootfileuid", "email", "displayname", "password"]


def acmd(seq, op, uid, supplied, **kw):
    row = dict(seq=seq, request_time=10 * seq, op=op, accountuid=uid, rootfileuid=None, email=None, displayname=None,
               password=None, isdeleted=None, logintime=None, changetime=None, createtime=None, supplied=supplied)
    row.update(kw)
    return row


def test_emails_stay_unique_in_order(spark):
    # Made-up accounts and placeholder passwords.
    base = dict(rootfileuid="r", displayname="n", password="p")
    cmds = [
        acmd(1, "insert", A, FULL, email="x", **base),
        acmd(2, "insert", B, FULL, email="x", **base),
        acmd(3, "insert", B, FULL, email="y", **base),
        acmd(4, "insert", A, FULL, email="z", **base),
        acmd(5, "update", B, ["email"], email="x"),
        acmd(6, "update", A, ["email"], email="z"),
        acmd(7, "update", B, ["email"], email="x"),
        acmd(8, "update", C, ["displayname"], displayname="q"),
        acmd(9, "update", A, []),
    ]
    st, final = apply_account_commands(spark.createDataFrame([], ACCOUNT), spark.createDataFrame(cmds, ACCOUNT_COMMANDS))
    got = {r["seq"]: (r["status"], r["changed"]) for r in st.collect()}
    assert got == {1: (200, True), 2: (409, False), 3: (200, True), 4: (200, False), 5: (409, False),
                   6: (200, True), 7: (200, True), 8: (200, False), 9: (422, False)}
    emails = {r["accountuid"]: r["email"] for r in final.collect()}
    assert emails == {A: "z", B: "x"}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_accounts_equal_serial_model(spark, data_root, which):
    d = f"{data_root}/{which}"
    reg = pq.read_table(f"{d}/account_registry.parquet").to_pylist()
    cmds = pq.read_table(f"{d}/account_commands.parquet").to_pylist()
    expected, final = apply_accounts(reg, cmds)
    st, fin = apply_account_commands(spark.read.schema(ACCOUNT).parquet(f"{d}/account_registry.parquet"),
                                     spark.read.schema(ACCOUNT_COMMANDS).parquet(f"{d}/account_commands.parquet"))
    assert {r["seq"]: (r["status"], r["changed"]) for r in st.collect()} == expected
    assert {r["accountuid"].lower(): r.asDict() for r in fin.collect()} == final


def test_odd_content_names_compare_exactly(spark, odd):
    got = registry_jobs.content_command_apply(spark, odd).collect()
    assert same_rows(got, duck_rows(odd, statement("content_command_apply")))


def test_components_follow_long_email_chains(spark):
    from synclog.operators.accounts import account_components

    # Made-up chain: account i holds email i and asks for email i+1.
    n = 40
    ids = [f"{i:08x}-0000-4000-8000-000000000000" for i in range(n)]
    reg = spark.createDataFrame([(ids[i], "r", f"e{i}", "n", "p", False, None, None, 1) for i in range(n)], ACCOUNT)
    cmds = spark.createDataFrame([acmd(i + 1, "update", ids[i], ["email"], email=f"e{i + 1}") for i in range(n - 1)],
                                 ACCOUNT_COMMANDS)
    comps = {r["a"]: r["comp"] for r in account_components(reg, cmds).collect()}
    assert set(comps.values()) == {ids[0]}
