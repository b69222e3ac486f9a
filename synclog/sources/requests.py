"""Decode raw HTTP requests into command rows.

One request becomes one row.  The route names the operation; the body is decoded by
its content type (a JSON object, or form-encoded pairs); only the keys the route accepts
are kept, and the others are listed as dropped.  Everything is built-in expressions:
JSON is parsed by Spark, form bodies are split and percent-decoded with ``try_url_decode``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclog.functions.checks import STRICT_JSON, is_json_object
from synclog.schemas import ACCOUNT_COLUMNS, PUBLIC_FILE_COLUMNS

FILE_KEYS = ["fileuid", "accountuid", "deviceuid"] + [c for c in PUBLIC_FILE_COLUMNS if c not in ("fileuid", "accountuid")]
ACCOUNT_KEYS = list(ACCOUNT_COLUMNS)
CONTENT_KEYS = ["name", "size"]
JOURNAL_KEYS = ["deviceuid", "accountuid", "fileuid"]
FILE_ROUTES = {
    "PUT /files/create": "create",
    "PUT /files/content": "content",
    "PUT /files/attributes": "attributes",
    "PUT /files/timestamps": "timestamps",
    "DELETE /files": "delete",
}


def route_op(route: Column):
    """(op, path_arg) from the route text."""
    cases = F.when(route == "PUT /accounts/insert", "account_insert")
    for r, o in FILE_ROUTES.items():
        cases = cases.when(route == r, o)
    cases = (
        cases.when(route.startswith("PUT /accounts/update/"), "account_update")
        .when(route == "PUT /content", "content_put")
        .when(route.rlike(r"\APOST /journal/latest/[^/]*\z"), "latest")
        .when(route.rlike(r"\APOST /journal/[^/]*\z"), "tail")
    )
    arg = (
        F.when(route.startswith("PUT /accounts/update/"), F.substring(route, len("PUT /accounts/update/") + 1, 1 << 20))
        .when(route.rlike(r"\APOST /journal/latest/[^/]*\z"), F.substring(route, len("POST /journal/latest/") + 1, 1 << 20))
        .when(route.rlike(r"\APOST /journal/[^/]*\z"), F.substring(route, len("POST /journal/") + 1, 1 << 20))
    )
    return cases, arg


def _accepted_keys(op: Column) -> Column:
    files = F.array(*[F.lit(k) for k in FILE_KEYS])
    return (
        F.when(op.isin(*FILE_ROUTES.values()), files)
        .when(op.isin("account_insert", "account_update"), F.array(*[F.lit(k) for k in ACCOUNT_KEYS]))
        .when(op == "content_put", F.array(*[F.lit(k) for k in CONTENT_KEYS]))
        .when(op.isin("tail", "latest"), F.array(*[F.lit(k) for k in JOURNAL_KEYS]))
        .otherwise(F.array().cast("array<string>"))
    )


def _json_pairs(body: Column, keep_nulls: bool) -> Column:
    """Array of (k, v) from a JSON object body, or null when it is not exactly one object."""
    ok = is_json_object(body)
    m = F.from_json(body, "map<string,string>", STRICT_JSON)
    entries = F.map_entries(m)
    value = lambda e: e["value"] if keep_nulls else F.coalesce(e["value"], F.lit("null"))
    pairs = F.transform(entries, lambda e: F.struct(e["key"].alias("k"), value(e).alias("v")))
    return F.when(ok, pairs)


def _form_pairs(body: Column) -> Column:
    """Array of (k, v) from a form body, or null when a piece fails to percent-decode."""
    pieces = F.filter(F.split(body, "&"), lambda p: p != "")

    def dec(x):
        # Bytes that are not UTF-8 decode to the replacement character; only one that was sent may stand.
        text = F.try_url_decode(F.regexp_replace(x, r"\+", " "))
        sent = F.regexp_count(x, F.lit("(?i)\ufffd|%EF%BF%BD"))
        return F.when(F.regexp_count(text, F.lit("\ufffd")) <= sent, text)

    pairs = F.transform(pieces, lambda p: F.struct(
        dec(F.substring_index(p, "=", 1)).alias("k"),
        F.when(F.instr(p, "=") > 0, dec(F.substring(p, F.instr(p, "=") + 1, 1 << 30))).otherwise(F.lit("")).alias("v"),
    ))
    ok = F.forall(pairs, lambda x: x["k"].isNotNull() & x["v"].isNotNull())
    return F.when(ok, pairs)


def request_decode(raw: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """One row per request: op, path_arg, status (400 when undecodable), fields, dropped, ifmatch.

    A JSON null becomes the text ``null``, or stays a null with ``keep_nulls``.
    """
    op, arg = route_op(F.col("route"))
    ctype = F.lower(F.trim(F.split(F.coalesce(F.col("content_type"), F.lit("")), ";").getItem(0)))
    pairs = (
        F.when(ctype == "application/json", _json_pairs(F.col("body"), keep_nulls))
        .when(ctype == "application/x-www-form-urlencoded", _form_pairs(F.col("body")))
    )
    base = raw.select("seq", "received_at", "ifmatch", op.alias("op"), arg.alias("path_arg"), pairs.alias("pairs"),
                      (ctype == "application/json").alias("is_json"))
    keys = F.array_distinct(F.transform("pairs", lambda p: p["k"]))
    accepted = _accepted_keys(F.col("op"))

    def value_of(k):
        vs = F.transform(F.filter("pairs", lambda p: p["k"] == k), lambda p: p["v"])
        last = F.element_at(vs, -1)
        return F.when(F.col("is_json") | (F.size(vs) == 1), last).otherwise(F.to_json(vs))

    kept = F.filter(keys, lambda k: F.array_contains(accepted, k))
    fields = F.map_from_arrays(kept, F.transform(kept, value_of))
    dropped = F.array_sort(F.filter(keys, lambda k: ~F.array_contains(accepted, k)))
    empty_map = F.create_map().cast("map<string,string>")
    return base.select(
        "seq", "op", "path_arg",
        F.when(F.col("pairs").isNull(), F.lit(400)).cast("int").alias("status"),
        F.when(F.col("pairs").isNull(), empty_map).otherwise(fields).alias("fields"),
        F.when(F.col("pairs").isNull(), F.array().cast("array<string>")).otherwise(dropped).alias("dropped"),
        "ifmatch", "received_at",
    )


def whole_number(text: Column) -> Column:
    """A 64-bit integer from an optional minus and digits, else null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


_BOOL = ("isdir", "islink")
_INT = ("filesize", "changetime", "modifytime", "accesstime", "createtime")
_TEXT = ("fileuid", "accountuid", "deviceuid", "checksum", "userattr", "attrhash")


def file_command_ingest(raw: DataFrame) -> DataFrame:
    """Typed file command rows from raw file-route requests, with quarantine status.

    Booleans come only from the texts true/false; integers from an optional minus and
    digits that fit 64 bits.  ``errors`` lists the fields whose text fails its type, plus
    'body' when the body could not be decoded (status 400, else 422 when errors).
    """
    dec = request_decode(raw.filter(F.col("route").isin(*FILE_ROUTES)))
    f = F.col("fields")
    typed, bad = {}, []
    for k in _TEXT:
        typed[k] = F.element_at(f, F.lit(k))
    for k in _BOOL:
        t = F.element_at(f, F.lit(k))
        typed[k] = F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
        bad.append((k, t.isNotNull() & ~t.isin("true", "false")))
    for k in _INT:
        t = F.element_at(f, F.lit(k))
        v = whole_number(t)
        typed[k] = v
        bad.append((k, t.isNotNull() & v.isNull()))
    bad.append(("body", F.col("status") == 400))
    errors = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in bad])))
    out = dec.select(
        "seq",
        F.floor(F.unix_micros("received_at") / F.lit(1000000)).cast("long").alias("request_time"),
        "op",
        typed["fileuid"].alias("fileuid"), typed["accountuid"].alias("accountuid"),
        typed["deviceuid"].alias("deviceuid"), F.col("ifmatch"),
        typed["isdir"].alias("isdir"), typed["islink"].alias("islink"),
        typed["filesize"].alias("filesize"), typed["checksum"].alias("checksum"),
        typed["userattr"].alias("userattr"), typed["attrhash"].alias("attrhash"),
        typed["changetime"].alias("changetime"), typed["modifytime"].alias("modifytime"),
        typed["accesstime"].alias("accesstime"), typed["createtime"].alias("createtime"),
        errors.alias("errors"),
    )
    status = F.when(F.array_contains("errors", "body"), 400).when(F.size("errors") > 0, 422)
    cols = [c for c in out.columns if c != "errors"]
    return out.select(*cols, status.cast("int").alias("status"), "errors")
