"""Account registry: insert, update and upsert commands that keep ids and emails unique.

An account command's outcome depends on its own account and on who holds the emails it
touches, so two accounts interact only through an email.  Accounts are grouped into
connected components of the "account holds or asks for email" graph by label
propagation (joins and aggregates, a few rounds).  Components are independent: Spark
shuffles the commands and registry rows by component, and each component's commands are
applied in seq order by a small per-command rule inside ``applyInArrow``.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from synclog.functions.checks import is_uuid
from synclog.schemas import ACCOUNT_COLUMNS, ACCOUNT_TYPES
from synclog.session import materialize

# The per-component rule runs in Python workers; ship it by value so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSERT_FIELDS = ("rootfileuid", "email", "displayname", "password")
NON_KEY = [c for c in ACCOUNT_COLUMNS if c != "accountuid"]
NULLABLE = ("logintime", "changetime")


def _edges(registry: DataFrame, cmds: DataFrame) -> DataFrame:
    reg = registry.select(F.lower("accountuid").alias("a"), F.col("email").alias("e"))
    asks = cmds.filter(F.array_contains("supplied", "email") & F.col("email").isNotNull()).select(
        F.lower("accountuid").alias("a"), F.col("email").alias("e"))
    return reg.unionByName(asks).filter(F.col("e").isNotNull()).distinct()


def account_components(registry: DataFrame, cmds: DataFrame) -> DataFrame:
    """(a, comp): the smallest account id connected to each account through emails.

    Only emails that two or more accounts hold or ask for can connect accounts, so the
    label propagation runs over those edges alone; every other account is its own
    component.  Each round pulls the smallest label through every contested email and
    then jumps each label to its own label's label, so a long chain of accounts linked by
    emails converges in a number of rounds logarithmic in its length.
    """
    edges = _edges(registry, cmds)
    contested = edges.groupBy("e").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("e")
    shared = materialize(edges.join(contested, "e", "left_semi"))
    label = shared.select("a").distinct().withColumn("comp", F.col("a"))
    while True:
        by_email = shared.join(label, "a").groupBy("e").agg(F.min("comp").alias("ec"))
        pulled = shared.join(by_email, "e").groupBy("a").agg(F.min("ec").alias("nc"))
        pulled_label = label.join(pulled, "a", "left").select(
            "a", F.least(F.col("comp"), F.coalesce(F.col("nc"), F.col("comp"))).alias("comp"), F.col("comp").alias("old"))
        hop = pulled_label.select(F.col("a").alias("via"), F.col("comp").alias("jc"))
        nxt = pulled_label.join(hop, pulled_label["comp"] == hop["via"], "left").select(
            "a", F.least(F.col("comp"), F.coalesce(F.col("jc"), F.col("comp"))).alias("comp"), "old")
        nxt = materialize(nxt)
        changed = nxt.filter(F.col("comp") != F.col("old")).limit(1).count()
        label = nxt.drop("old")
        if not changed:
            break
    nodes = registry.select(F.lower("accountuid").alias("a")).unionByName(
        cmds.select(F.lower("accountuid").alias("a"))).distinct()
    return nodes.join(label, "a", "left").select("a", F.coalesce(F.col("comp"), F.col("a")).alias("comp"))


_OUT = StructType([
    StructField("kind", StringType()), StructField("seq", LongType()),
    StructField("status", IntegerType()), StructField("changed", BooleanType()),
    *[StructField(c, ACCOUNT_TYPES[c]) for c in ACCOUNT_COLUMNS],
])


def _apply_bucket(table: pa.Table) -> pa.Table:
    """Apply every component packed into this bucket, one component at a time."""
    components = {}
    for row in table.to_pylist():
        components.setdefault(row["comp"], []).append(row)
    out = [r for rows in components.values() for r in _apply_component(rows)]
    return pa.Table.from_pylist(out, schema=to_arrow_schema(_OUT))


def _apply_component(rows: list) -> list:
    """Apply one component's commands in seq order; emit statuses and final rows."""
    accounts, owner = {}, {}
    for r in rows:
        if r["kind"] == "reg":
            row = {c: r[c] for c in ACCOUNT_COLUMNS}
            key = row["accountuid"].lower()
            accounts[key] = row
            if row["email"] is not None:
                owner[row["email"]] = key
    out = []
    cmds = sorted((r for r in rows if r["kind"] == "cmd"), key=lambda r: r["seq"])
    for c in cmds:
        key = c["accountuid"].lower()
        sup = set(c["supplied"]) if c["supplied"] is not None else set()
        vals = {f: c[f] for f in NON_KEY}
        op, now = c["op"], c["request_time"]
        cur = accounts.get(key)
        status, new = 200, None
        if op not in ("insert", "update", "upsert"):
            status = 422
        elif op == "update" and not (sup & set(NON_KEY)):
            status = 422
        elif (op == "insert" or (cur is None and op == "upsert")) and not set(INSERT_FIELDS) <= sup:
            status = 422
        elif cur is not None and op == "insert":
            status = 200
        elif cur is None and op == "update":
            status = 200
        else:
            if cur is None:
                new = {"accountuid": key, "isdeleted": False, "logintime": None, "changetime": None, "createtime": now}
                for f in NON_KEY:
                    if f in sup:
                        new[f] = vals[f]
            else:
                new = dict(cur)
                for f in NON_KEY:
                    if f in sup:
                        new[f] = vals[f]
            holder = owner.get(new["email"]) if new.get("email") is not None else None
            if "email" in sup and holder is not None and holder != key:
                status, new = 409, None
            elif any(new.get(f) is None for f in NON_KEY if f not in NULLABLE):
                status, new = 409, None
        changed = False
        if new is not None:
            changed = cur is None or any(cur.get(f) != new.get(f) for f in ACCOUNT_COLUMNS)
            if cur is not None and cur.get("email") != new["email"] and owner.get(cur.get("email")) == key:
                del owner[cur["email"]]
            owner[new["email"]] = key
            accounts[key] = new
        out.append({"kind": "status", "seq": c["seq"], "status": status, "changed": changed})
    for row in accounts.values():
        out.append({"kind": "row", "seq": None, "status": None, "changed": None, **row})
    return out


def apply_account_commands(registry: DataFrame, cmds: DataFrame, bucket_count: int = None):
    """Apply the account command log; returns (statuses, final registry).

    ``statuses``: seq, op, status, changed (no passwords).  Commands with a malformed
    accountuid are 422 without entering the fold.
    """
    ok = is_uuid("accountuid")
    bad = cmds.filter(~ok).select("seq", "op", F.lit(422).alias("status"), F.lit(False).alias("changed"))
    good = cmds.filter(ok)
    comps = account_components(registry, good)
    reg_rows = registry.select(F.lit("reg").alias("kind"), F.lit(None).cast("long").alias("seq"),
                               F.lit(None).cast("long").alias("request_time"), F.lit(None).cast("string").alias("op"),
                               F.lit(None).cast("array<string>").alias("supplied"), *ACCOUNT_COLUMNS)
    cmd_rows = good.select(F.lit("cmd").alias("kind"), "seq", "request_time", "op", "supplied", *ACCOUNT_COLUMNS)
    both = reg_rows.unionByName(cmd_rows).withColumn("a", F.lower("accountuid")).join(comps, "a").drop("a")
    touched = both.filter(F.col("kind") == "cmd").select("comp").distinct()
    work = both.join(touched, "comp", "left_semi")
    # Components are packed into hash buckets so Python is called once per bucket, not
    # once per (mostly single-account) component; a bucket never splits a component.
    buckets = bucket_count or 4 * int(registry.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = work.withColumn("bucket", F.pmod(F.xxhash64("comp"), F.lit(buckets)))
    applied = materialize(work.groupBy("bucket").applyInArrow(_apply_bucket, _OUT))
    statuses = applied.filter(F.col("kind") == "status").select("seq", "status", "changed")
    statuses = statuses.join(good.select("seq", "op"), "seq").select("seq", "op", "status", "changed")
    statuses = statuses.unionByName(bad)
    untouched = registry.join(comps.join(touched, "comp", "left_semi"),
                              F.lower(registry["accountuid"]) == F.col("a"), "left_anti")
    final = untouched.select(*ACCOUNT_COLUMNS).unionByName(
        applied.filter(F.col("kind") == "row").select(*ACCOUNT_COLUMNS))
    return statuses, final


def account_lookup(registry: DataFrame, keys: DataFrame) -> DataFrame:
    """Accounts by id without password or changetime; deleted accounts are returned."""
    k = keys.select(F.lower(F.col(keys.columns[0])).alias("key_text")).filter(F.col("key_text").isNotNull()).distinct()
    cols = [c for c in ACCOUNT_COLUMNS if c not in ("password", "changetime")]
    reg = registry.select(F.lower("accountuid").alias("__k"), *cols)
    j = k.join(reg, (k["key_text"] == reg["__k"]) & is_uuid(k["key_text"]), "left")
    status = F.when(~is_uuid("key_text"), 422).when(F.col("__k").isNull(), 404).otherwise(200)
    return j.select("key_text", status.cast("int").alias("status"), *cols)
