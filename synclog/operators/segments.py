"""Exact parallel prefix for the per-file command fold on hot files.

A hot file's commands are cut into segments of bounded size.  What a segment does to
the file's decision state (exists/deleted, checksum, attribute hash) is summarised
without knowing the state it starts from:

* the existence trajectory depends only on the entry existence (absent, deleted, live),
  so the segment is simulated once for each of the three;
* given that trajectory, the checksum and the attribute hash evolve independently, and a
  segment observes its entry hash only by comparing it with guard values (``ifmatch``).
  The summary of a hash is therefore a finite map "entry equals guard g -> exit hash",
  plus a default exit (unchanged, or a value the segment sets regardless).

Summaries are computed for all segments in parallel (one bounded group each).  A scan
over one file's summaries, in segment order, then gives every segment's entry state
exactly; it touches one small summary per segment, never the commands.  With the entry
states known, all segments are folded in parallel.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from synclog.schemas import EMPTY_SHA

# These rules run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES = ("A", "D", "L")  # absent, deleted, live

SUMMARY = StructType([
    StructField("key", StringType()), StructField("seg", LongType()), StructField("e0", StringType()),
    StructField("e_exit", StringType()),
    StructField("cs_keys", ArrayType(StringType())), StructField("cs_vals", ArrayType(StringType())),
    StructField("cs_same", BooleanType()), StructField("cs_default", StringType()),
    StructField("ah_keys", ArrayType(StringType())), StructField("ah_vals", ArrayType(StringType())),
    StructField("ah_same", BooleanType()), StructField("ah_default", StringType()),
])

ENTRY = StructType([
    StructField("key", StringType()), StructField("seg", LongType()), StructField("ex", BooleanType()),
    StructField("isdeleted", BooleanType()), StructField("checksum", StringType()), StructField("attrhash", StringType()),
])


def _v(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NA else x


def trajectory(ops, e0):
    """Liveness before each command and what each create/delete does, from entry ``e0``."""
    e, live, kind = e0, [], []
    for op in ops:
        live.append(e == "L")
        if op == "create":
            kind.append("409" if e == "L" else ("rev" if e == "D" else "ins"))
            e = "L"
        elif op == "delete" and e == "L":
            kind.append("del")
            e = "D"
        else:
            kind.append("")
    return live, kind, e


def _sets(dim, r, kind):
    """The value a create sets regardless of the entry hash, or None when it keeps it."""
    if kind == "ins":
        return (r["checksum"] or EMPTY_SHA) if dim == "cs" else r["ins_ah"]
    if kind == "rev":
        if dim == "cs":
            return r["checksum"]
        return r["new_ah"] if r["new_ah"] is not None else r["attrhash"]
    return None


def _guard(dim):
    return ("content", "checksum") if dim == "cs" else ("attributes", "new_ah")


def symbolic(dim, rows, live, kind):
    """(probes, same, default) for one hash: exit per matching guard value, else default.

    Goes from the last command back to the first.  What later commands make of a value is then known
    when the command that sets it is reached, so the work is one step per command.
    """
    op_name, new_field = _guard(dim)
    probes, same, default = {}, True, None
    for r, is_live, k in zip(reversed(rows), reversed(live), reversed(kind)):
        s = _sets(dim, r, k)
        if s is not None:
            probes, same, default = {}, False, probes.get(s, s if same else default)
        elif r["op"] == op_name and is_live:
            c = r[new_field]
            probes[r["ifmatch"]] = probes.get(c, c if same else default)
    return probes, same, default


def summarize_segment(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("seq")
    rows = [{k: _v(v) for k, v in r.items()} for r in pdf.to_dict("records")]
    key, seg = rows[0]["key"], int(rows[0]["seg"])
    ops = [r["op"] for r in rows]
    out = []
    for e0 in ENTRIES:
        live, kind, e_exit = trajectory(ops, e0)
        cs = symbolic("cs", rows, live, kind)
        ah = symbolic("ah", rows, live, kind)
        out.append({
            "key": key, "seg": seg, "e0": e0, "e_exit": e_exit,
            "cs_keys": list(cs[0].keys()), "cs_vals": list(cs[0].values()), "cs_same": cs[1], "cs_default": cs[2],
            "ah_keys": list(ah[0].keys()), "ah_vals": list(ah[0].values()), "ah_same": ah[1], "ah_default": ah[2],
        })
    return pd.DataFrame(out, columns=[f.name for f in SUMMARY.fields])


def _apply(keys, vals, same, default, c):
    keys = list(keys) if keys is not None else []
    if c is not None and c in keys:
        return list(vals)[keys.index(c)]
    return c if same else default


def scan_segments(pdf: pd.DataFrame) -> pd.DataFrame:
    """Entry decision state of every segment of one file, from its starting row."""
    cat = pdf[pdf["kind"] == "cat"]
    sums = pdf[pdf["kind"] == "sum"]
    key = pdf["key"].iloc[0]
    if len(cat):
        c = cat.iloc[0]
        e = "D" if bool(c["isdeleted"]) else "L"
        cs, ah = _v(c["checksum"]), _v(c["attrhash"])
    else:
        e, cs, ah = "A", None, None
    by_seg = {}
    for r in sums.to_dict("records"):
        by_seg.setdefault(int(r["seg"]), {})[r["e0"]] = r
    out = []
    for seg in sorted(by_seg):
        out.append({"key": key, "seg": seg, "ex": e != "A", "isdeleted": e == "D", "checksum": cs, "attrhash": ah})
        s = by_seg[seg][e]
        cs = _apply(s["cs_keys"], s["cs_vals"], bool(s["cs_same"]), _v(s["cs_default"]), cs)
        ah = _apply(s["ah_keys"], s["ah_vals"], bool(s["ah_same"]), _v(s["ah_default"]), ah)
        e = s["e_exit"]
    frame = pd.DataFrame(out, columns=[f.name for f in ENTRY.fields])
    frame["seg"] = pd.array(frame["seg"].tolist(), dtype="Int64")
    for b in ("ex", "isdeleted"):
        frame[b] = pd.array(frame[b].tolist(), dtype="boolean")
    return frame


def segment_entry_states(segmented: DataFrame, start_states: DataFrame) -> DataFrame:
    """(key, seg, ex, isdeleted, checksum, attrhash) at the start of every segment.

    ``segmented``: normalized commands with ``key``, ``seg`` (and ``new_ah``/``ins_ah``).
    ``start_states``: key, isdeleted, checksum, attrhash of the files that exist.
    """
    cols = ["key", "seg", "seq", "op", "ifmatch", "checksum", "attrhash", "new_ah", "ins_ah"]
    summaries = segmented.select(*cols).groupBy("key", "seg").applyInPandas(summarize_segment, SUMMARY)
    sum_rows = summaries.select(F.lit("sum").alias("kind"), "key", "seg", "e0", "e_exit", "cs_keys", "cs_vals",
                                "cs_same", "cs_default", "ah_keys", "ah_vals", "ah_same", "ah_default",
                                F.lit(None).cast("boolean").alias("isdeleted"),
                                F.lit(None).cast("string").alias("checksum"), F.lit(None).cast("string").alias("attrhash"))
    cat_rows = start_states.select(
        F.lit("cat").alias("kind"), "key", F.lit(None).cast("long").alias("seg"),
        *[F.lit(None).cast(SUMMARY[f].dataType).alias(f) for f in
          ("e0", "e_exit", "cs_keys", "cs_vals", "cs_same", "cs_default", "ah_keys", "ah_vals", "ah_same", "ah_default")],
        "isdeleted", "checksum", "attrhash")
    return sum_rows.unionByName(cat_rows).groupBy("key").applyInPandas(scan_segments, ENTRY)


# Whole-row replace: an accepted command replaces the whole state, so a segment's effect
# on an existing entry state is decided by the first command whose guard pair holds.

REPLACE_SUMMARY = StructType([
    StructField("key", StringType()), StructField("seg", LongType()),
    StructField("absent_fh", StringType()), StructField("absent_ah", StringType()),
    StructField("g_pf", ArrayType(StringType())), StructField("g_pa", ArrayType(StringType())),
    StructField("g_fh", ArrayType(StringType())), StructField("g_ah", ArrayType(StringType())),
])

REPLACE_ENTRY = StructType([
    StructField("key", StringType()), StructField("seg", LongType()), StructField("ex", BooleanType()),
    StructField("del", BooleanType()), StructField("fh", StringType()), StructField("ah", StringType()),
])


def replace_guard(pf, pa, fh, ah, dl) -> bool:
    gf = (pf == fh) if pf is not None else (fh is None or dl)
    ga = (pa == ah) if pa is not None else (ah is None or dl)
    return bool(gf and ga)


def run_replace(rows, start, fh, ah):
    """Concrete simulation from an accepted state (exists, not deleted)."""
    for r in rows[start:]:
        if replace_guard(r["prevfilehash"], r["prevattrhash"], fh, ah, False):
            fh, ah = r["new_fh"], r["new_ah"]
    return fh, ah


def summarize_replace_segment(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("seq")
    rows = [{k: _v(v) for k, v in r.items()} for r in pdf.to_dict("records")]
    key, seg = rows[0]["key"], int(rows[0]["seg"])
    afh, aah = run_replace(rows, 1, rows[0]["new_fh"], rows[0]["new_ah"])
    seen, pf, pa, efh, eah = set(), [], [], [], []
    for k, r in enumerate(rows):
        g = (r["prevfilehash"], r["prevattrhash"])
        if g in seen:
            continue
        seen.add(g)
        x = run_replace(rows, k + 1, r["new_fh"], r["new_ah"])
        pf.append(g[0])
        pa.append(g[1])
        efh.append(x[0])
        eah.append(x[1])
    return pd.DataFrame([{"key": key, "seg": seg, "absent_fh": afh, "absent_ah": aah,
                          "g_pf": pf, "g_pa": pa, "g_fh": efh, "g_ah": eah}],
                        columns=[f.name for f in REPLACE_SUMMARY.fields])


def scan_replace_segments(pdf: pd.DataFrame) -> pd.DataFrame:
    cat = pdf[pdf["kind"] == "cat"]
    key = pdf["key"].iloc[0]
    if len(cat):
        r = cat.iloc[0]
        ex, dl, fh, ah = True, bool(r["del"]) if _v(r["del"]) is not None else False, _v(r["fh"]), _v(r["ah"])
    else:
        ex, dl, fh, ah = False, False, None, None
    out = []
    for s in sorted(pdf[pdf["kind"] == "sum"].to_dict("records"), key=lambda r: r["seg"]):
        out.append({"key": key, "seg": int(s["seg"]), "ex": ex, "del": dl, "fh": fh, "ah": ah})
        if not ex:
            ex, dl, fh, ah = True, False, _v(s["absent_fh"]), _v(s["absent_ah"])
            continue
        for p1, p2, x1, x2 in zip(s["g_pf"], s["g_pa"], s["g_fh"], s["g_ah"]):
            if replace_guard(_v(p1), _v(p2), fh, ah, dl):
                dl, fh, ah = False, _v(x1), _v(x2)
                break
    frame = pd.DataFrame(out, columns=[f.name for f in REPLACE_ENTRY.fields])
    frame["seg"] = pd.array(frame["seg"].tolist(), dtype="Int64")
    for b in ("ex", "del"):
        frame[b] = pd.array(frame[b].tolist(), dtype="boolean")
    return frame


def replace_segment_entries(segmented: DataFrame, start_states: DataFrame) -> DataFrame:
    """(key, seg, ex, del, fh, ah) at the start of every segment of the hot files."""
    cols = ["key", "seg", "seq", "prevfilehash", "prevattrhash", "new_fh", "new_ah"]
    sums = segmented.select(*cols).groupBy("key", "seg").applyInPandas(summarize_replace_segment, REPLACE_SUMMARY)
    sum_rows = sums.select(F.lit("sum").alias("kind"), "*", F.lit(None).cast("boolean").alias("del"),
                           F.lit(None).cast("string").alias("fh"), F.lit(None).cast("string").alias("ah"))
    cat_rows = start_states.select(
        F.lit("cat").alias("kind"), "key", F.lit(None).cast("long").alias("seg"),
        *[F.lit(None).cast(REPLACE_SUMMARY[f].dataType).alias(f) for f in
          ("absent_fh", "absent_ah", "g_pf", "g_pa", "g_fh", "g_ah")],
        "del", "fh", "ah")
    return sum_rows.unionByName(cat_rows).groupBy("key").applyInPandas(scan_replace_segments, REPLACE_ENTRY)
