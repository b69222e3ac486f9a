"""Validation and the ordered application of file commands to the catalog.

A command log holds creates, content updates (compare-and-swap on ``checksum``),
attribute updates (compare-and-swap on ``attrhash``), timestamp updates and soft deletes.
Whether a command succeeds depends on which earlier commands for the same file did, so
the result must equal applying the commands one at a time in ``seq`` order.

Files are independent, so the log is shuffled once by file and each file's commands are
folded in ``seq`` order with Spark's higher-order ``aggregate`` (JVM side, no Python).
Validation does not depend on state, so rejected commands (422) never enter the fold.
Files with more than ``segment_size`` commands (hot files) are not folded by one task:
their commands are ranked with a blocked rank and cut into segments of ``segment_size``;
``synclog.operators.segments`` summarises every segment in parallel and derives each
segment's exact entry state from the summaries, and then all segments are folded in
parallel.  No task ever holds more than ``segment_size`` commands of one file, and there
is no loop of jobs whose length grows with the hot file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclog.functions.checks import is_hash64, is_json_container, is_uuid, sorted_names, upper_sha256
from synclog.operators.ranking import block_rank
from synclog.schemas import EMPTY_ATTR, EMPTY_SHA, FILE_COLUMNS, FILE_TYPES
from synclog.session import materialize

OPS = ("create", "content", "attributes", "timestamps", "delete")
# Fields each operation accepts; everything else in a command is ignored.
ACCEPTED = {
    "create": ("isdir", "islink", "checksum", "filesize", "userattr", "attrhash",
               "changetime", "modifytime", "accesstime", "createtime"),
    "content": ("ifmatch", "checksum", "filesize", "changetime", "modifytime"),
    "attributes": ("ifmatch", "userattr", "changetime"),
    "timestamps": ("changetime", "modifytime", "accesstime"),
    "delete": (),
}
REQUIRED = {
    "content": ("ifmatch", "checksum", "filesize"),
    "attributes": ("ifmatch", "userattr"),
}
CMD_FIELDS = ("ifmatch", "isdir", "islink", "filesize", "checksum", "userattr", "attrhash",
              "changetime", "modifytime", "accesstime", "createtime")
ROW_FIELDS = [c for c in FILE_COLUMNS if c != "fileuid"]
DEFAULT_SEGMENT = 8192
ACCEPTED_STATUS = (200, 201)


def accepts(op: Column, field: str) -> Column:
    ops = [o for o, fs in ACCEPTED.items() if field in fs]
    return op.isin(*ops) if ops else F.lit(False)


def command_errors(cmds: DataFrame) -> Column:
    """Sorted names of the fields that fail their rule, for the command's operation."""
    op = F.col("op")

    def supplied(f):
        return accepts(op, f) & F.col(f).isNotNull()

    checks = [
        ("op", ~F.coalesce(op.isin(*OPS), F.lit(False))),
        ("fileuid", ~is_uuid("fileuid")),
        ("accountuid", ~is_uuid("accountuid")),
        ("deviceuid", ~is_uuid("deviceuid")),
    ]
    for f in ("ifmatch", "checksum", "attrhash"):
        checks.append((f, supplied(f) & ~is_hash64(f)))
    checks.append(("userattr", supplied("userattr") & ~is_json_container("userattr")))
    for o, fields in REQUIRED.items():
        for f in fields:
            checks.append((f, (op == o) & F.col(f).isNull()))
    no_time = F.col("changetime").isNull() & F.col("modifytime").isNull() & F.col("accesstime").isNull()
    checks.append(("changetime", (op == "timestamps") & no_time))
    return sorted_names(*checks)


def validate_file_commands(cmds: DataFrame) -> DataFrame:
    """One row per distinct seq: op, status 422 with every failing field, else null."""
    errors = command_errors(cmds)
    out = cmds.select("seq", "op", errors.alias("errors")).dropDuplicates(["seq"])
    return out.select("seq", "op", F.when(F.size("errors") > 0, F.lit(422)).cast("int").alias("status"), "errors")


def _normalized(cmds: DataFrame) -> DataFrame:
    """Valid commands keyed by lower-case fileuid, with fields the op ignores set to null."""
    cols = [
        F.lower("fileuid").alias("key"),
        "seq", "op", "request_time",
        F.lower("deviceuid").alias("deviceuid"),
        F.lower("accountuid").alias("accountuid"),
    ]
    cols += [F.when(accepts(F.col("op"), f), F.col(f)).alias(f) for f in CMD_FIELDS]
    return cmds.select(*cols)


# Status codes written by the fold, one character per command.
CODE_STATUS = {"1": 201, "V": 201, "2": 200, "R": 200, "4": 404, "9": 409, "P": 412}


def _decide(repeat_ok: bool):
    """One step of the fold: the decision state is (ex, del, cs, ah) plus the codes so far.

    Only what later decisions depend on is carried: whether the row exists, whether it
    is deleted, and the two hashes the guards compare.  Codes: 1 insert, V revive,
    2 accepted update or delete, R repeated delete accepted without change, 4 missing,
    9 conflict, P failed guard.
    """

    def merge(s: Column, c: Column) -> Column:
        op = c["op"]
        ex, dl = s["ex"], s["del"]
        live = ex & ~dl
        code = (
            F.when(op == "create", F.when(live, F.lit("9")).when(ex, F.lit("V")).otherwise(F.lit("1")))
            .when(op == "delete", F.when(live, F.lit("2")).when(ex & F.lit(repeat_ok), F.lit("R")).otherwise(F.lit("4")))
            .when(~live, F.lit("4"))
            .when(op == "content", F.when(c["ifmatch"] == s["cs"], F.lit("2")).otherwise(F.lit("P")))
            .when(op == "attributes", F.when(c["ifmatch"] == s["ah"], F.lit("2")).otherwise(F.lit("P")))
            .otherwise(F.lit("2"))
        )
        ins, rev, upd = code == "1", code == "V", code == "2"
        return F.struct(
            (ex | ins).alias("ex"),
            F.when(ins | rev, F.lit(False)).when(upd & (op == "delete"), F.lit(True)).otherwise(dl).alias("del"),
            F.when(ins, F.coalesce(c["checksum"], F.lit(EMPTY_SHA)))
            .when(rev, F.coalesce(c["checksum"], s["cs"]))
            .when(upd & (op == "content"), c["checksum"])
            .otherwise(s["cs"]).alias("cs"),
            F.when(ins, c["ins_ah"])
            .when(rev, F.coalesce(c["new_ah"], c["attrhash"], s["ah"]))
            .when(upd & (op == "attributes"), c["new_ah"])
            .otherwise(s["ah"]).alias("ah"),
            F.concat(s["codes"], code).alias("codes"),
        )

    return merge


def _set_events(code: Column):
    """Per row field, the (condition, value) pairs by which an applied command sets it."""
    op, now = F.col("op"), F.col("request_time")
    ins, rev, upd = code == "1", code == "V", code == "2"

    def c(f):
        return F.col(f)

    def sup(f):
        return rev & c(f).isNotNull()

    touch = F.coalesce(c("changetime"), now)
    return {
        "accountuid": [(ins | rev, c("accountuid"))],
        "isdir": [(ins, F.coalesce(c("isdir"), F.lit(False))), (sup("isdir"), c("isdir"))],
        "islink": [(ins, F.coalesce(c("islink"), F.lit(False))), (sup("islink"), c("islink"))],
        "isdeleted": [(ins | rev, F.lit(False)), (upd & (op == "delete"), F.lit(True))],
        "filesize": [(ins, F.coalesce(c("filesize"), F.lit(0).cast("long"))), (sup("filesize"), c("filesize")),
                     (upd & (op == "content"), c("filesize"))],
        "checksum": [(ins, F.coalesce(c("checksum"), F.lit(EMPTY_SHA))), (sup("checksum"), c("checksum")),
                     (upd & (op == "content"), c("checksum"))],
        "userattr": [(ins, F.coalesce(c("userattr"), F.lit(EMPTY_ATTR))), (sup("userattr"), c("userattr")),
                     (upd & (op == "attributes"), c("userattr"))],
        "attrhash": [(ins, c("ins_ah")), (sup("userattr"), c("new_ah")), (sup("attrhash"), c("attrhash")),
                     (upd & (op == "attributes"), c("new_ah"))],
        "changetime": [(ins, touch), (sup("changetime"), c("changetime")),
                       (upd & op.isin("content", "attributes", "timestamps"), touch)],
        "modifytime": [(ins, c("modifytime")), (sup("modifytime"), c("modifytime")),
                       (upd & (op == "content"), F.coalesce(c("modifytime"), now)),
                       (upd & (op == "timestamps") & c("modifytime").isNotNull(), c("modifytime"))],
        "accesstime": [(ins, c("accesstime")), (sup("accesstime"), c("accesstime")),
                       (upd & (op == "timestamps") & c("accesstime").isNotNull(), c("accesstime"))],
        "createtime": [(ins, F.coalesce(c("createtime"), now)), (sup("createtime"), c("createtime"))],
    }


def _with_hashes(cmds: DataFrame) -> DataFrame:
    extra = cmds.withColumn("new_ah", F.when(F.col("userattr").isNotNull(), upper_sha256("userattr")))
    return extra.withColumn("ins_ah", upper_sha256(F.coalesce(F.col("userattr"), F.lit(EMPTY_ATTR))))


def _event(events) -> Column:
    ev = None
    for cond, val in events:
        ev = F.when(cond, F.struct(val.alias("v"))) if ev is None else ev.when(cond, F.struct(val.alias("v")))
    return ev


def _fold(states: DataFrame, cmds: DataFrame, repeat_ok: bool):
    """Apply each key's commands in seq order, starting from its state row.

    ``states``: key, ex and the row fields for keys that have a row.  ``cmds``: normalized
    commands.  One shuffle groups the commands by key; the fold over the sorted array
    decides every status and writes one code character per command; the rows after each
    command come from running ``last(..., ignorenulls)`` aggregates over the same key
    partitioning, falling back to the starting row.  Returns (outcomes, final states).
    """
    return _rows(_coded(states, cmds, repeat_ok))


def _coded(states: DataFrame, cmds: DataFrame, repeat_ok: bool) -> DataFrame:
    """Commands exploded back from the per-key fold, each with its status ``code``."""
    extra = _with_hashes(cmds)
    cmd_cols = ["seq", "op", "request_time", "deviceuid", "accountuid", *CMD_FIELDS, "new_ah", "ins_ah"]
    grouped = extra.groupBy("key").agg(F.array_sort(F.collect_set(F.struct(*cmd_cols))).alias("cmds"))
    init_cols = [F.col(f).alias(f"init_{f}") for f in ROW_FIELDS]
    st = states.select("key", "ex", *init_cols)
    joined = grouped.join(st, "key", "left").withColumn("ex", F.coalesce(F.col("ex"), F.lit(False)))
    init = F.struct(
        F.col("ex").alias("ex"),
        F.coalesce(F.col("init_isdeleted"), F.lit(False)).alias("del"),
        F.col("init_checksum").alias("cs"),
        F.col("init_attrhash").alias("ah"),
        F.lit("").alias("codes"),
    )
    folded = joined.select(
        "key", F.col("ex").alias("init_ex"), *[f"init_{f}" for f in ROW_FIELDS], "cmds",
        F.aggregate("cmds", init, _decide(repeat_ok))["codes"].alias("codes"),
    )
    exploded = folded.select(
        "key", "init_ex", *[f"init_{f}" for f in ROW_FIELDS], "codes", F.posexplode("cmds").alias("pos", "c")
    ).select(
        "key", "init_ex", *[f"init_{f}" for f in ROW_FIELDS], "c.*",
        F.substring(F.col("codes"), F.col("pos") + 1, 1).alias("code"),
    )
    return exploded


def _rows(exploded: DataFrame):
    """Rows after each command and the final state per key, from the coded commands."""
    code = F.col("code")
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = []
    for f, events in _set_events(code).items():
        last = F.last(_event(events), ignorenulls=True).over(w)
        after.append(F.when(last.isNotNull(), last["v"]).otherwise(F.col(f"init_{f}")).alias(f))
    ex_after = (F.col("init_ex") | F.max((code == "1").cast("int")).over(w).cast("boolean")).alias("ex")
    status = F.element_at(F.create_map(*[x for k, v in CODE_STATUS.items() for x in (F.lit(k), F.lit(v))]), code)
    rows = exploded.select(
        "key", "seq", "op", status.cast("int").alias("status"), "deviceuid",
        F.col("accountuid").alias("cmd_accountuid"),
        F.col("modifytime").isNotNull().alias("modifytime_supplied"),
        F.col("accesstime").isNotNull().alias("accesstime_supplied"),
        ex_after, *after,
    )
    # Outcomes, the final snapshot and the journal ids all read the fold: compute it once.
    rows = materialize(rows)
    outcomes = rows.drop("ex")
    final = rows.groupBy("key").agg(F.max_by(F.struct("ex", *ROW_FIELDS), F.col("seq")).alias("r")).select("key", "r.*")
    return outcomes, final


def _fold_hot(states: DataFrame, hot_cmds: DataFrame, hot: DataFrame, repeat_ok: bool, segment_size: int):
    """Fold hot files in parallel segments of at most ``segment_size`` commands.

    Segments come from a blocked rank of each hot file's commands.  Their entry decision
    states come from the summary scan in ``segments``; their entry rows from the last
    setter of each column in earlier segments (a per-segment aggregate and a running
    ``last`` over one row per segment); then every segment is folded like a cold file.
    """
    from synclog.operators.segments import segment_entry_states

    cmds = _with_hashes(hot_cmds.dropDuplicates(["key", "seq"]))
    ranked = block_rank(cmds, "seq", ["key"], rank_name="__rk")
    seg = materialize(ranked.withColumn("seg", F.floor((F.col("__rk") - 1) / segment_size).cast("long")).drop("__rk"))
    start = states.join(hot, "key", "left_semi")
    entry = segment_entry_states(seg, start.select("key", "isdeleted", "checksum", "attrhash"))

    gkey = F.concat_ws("#", F.col("key"), F.col("seg").cast("string"))
    seg_cmds = seg.withColumn("key", gkey).drop("seg", "new_ah", "ins_ah")
    dec = entry.select(gkey.alias("key"), "ex", *[
        F.col(f) if f in ("isdeleted", "checksum", "attrhash") else F.lit(None).cast(FILE_TYPES[f]).alias(f)
        for f in ROW_FIELDS])
    coded = _coded(dec, seg_cmds, repeat_ok).withColumn("okey", F.substring_index("key", "#", 1)).withColumn(
        "seg", F.substring_index("key", "#", -1).cast("long"))
    code = F.col("code")
    setters = {f: _event(ev) for f, ev in _set_events(code).items()}
    seg_last = coded.groupBy("okey", "seg").agg(
        *[F.max_by(e, F.when(e.isNotNull(), F.col("seq"))).alias(f"l_{f}") for f, e in setters.items()],
        F.max((code == "1").cast("int")).alias("ins"),
    )
    before = Window.partitionBy("okey").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    start_rows = start.select(F.col("key").alias("okey"), F.lit(True).alias("s_ex"),
                              *[F.col(f).alias(f"s_{f}") for f in ROW_FIELDS])
    j = seg_last.join(start_rows, "okey", "left")
    prior = {f: F.last(F.col(f"l_{f}"), ignorenulls=True).over(before) for f in ROW_FIELDS}
    entry_rows = j.select(
        F.concat_ws("#", F.col("okey"), F.col("seg").cast("string")).alias("key"),
        (F.coalesce(F.col("s_ex"), F.lit(False))
         | F.coalesce(F.max("ins").over(before), F.lit(0)).cast("boolean")).alias("ex"),
        *[F.when(prior[f].isNotNull(), prior[f]["v"]).otherwise(F.col(f"s_{f}")).alias(f) for f in ROW_FIELDS],
    )
    outs, finals = _fold(entry_rows, seg_cmds, repeat_ok)
    outs = outs.withColumn("key", F.substring_index("key", "#", 1))
    finals = finals.select(F.substring_index("key", "#", 1).alias("key"),
                           F.substring_index("key", "#", -1).cast("long").alias("seg"), "ex", *ROW_FIELDS)
    final = finals.groupBy("key").agg(F.max_by(F.struct("ex", *ROW_FIELDS), F.col("seg")).alias("r")).select("key", "r.*")
    return outs, final


def _catalog_states(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.lower("fileuid").alias("key"), F.lit(True).alias("ex"), *ROW_FIELDS)


@dataclass
class AppliedBatch:
    """Result of applying a command log.

    ``outcomes``: one row per distinct seq with op, status, the command's ids and the
    file row after the command.  ``snapshot``: the catalog afterwards.
    """

    outcomes: DataFrame
    snapshot: DataFrame


def apply_file_commands(catalog: DataFrame, commands: DataFrame, repeat_ok: bool = False,
                        segment_size: int = DEFAULT_SEGMENT) -> AppliedBatch:
    """Apply ``commands`` to ``catalog`` as if one at a time in ascending seq.

    Rows repeating a seq count once; ``request_time`` stands in for "now".
    """
    # Validation is the costliest per-row work and three branches read it: do it once.
    checked = materialize(commands.withColumn("errors", command_errors(commands)))
    rejected = (
        checked.filter(F.size("errors") > 0)
        .select("seq", "op", F.lit(422).alias("status"), "errors",
                F.when(is_uuid("fileuid"), F.lower("fileuid")).alias("key"),
                F.lower("deviceuid").alias("deviceuid"), F.lower("accountuid").alias("cmd_accountuid"))
        .dropDuplicates(["seq"])
    )
    valid = _normalized(checked.filter(F.size("errors") == 0))
    states = _catalog_states(catalog)

    counts = valid.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    # At most one file per ``segment_size`` commands: few enough to broadcast, so that no join moves the log.
    hot = F.broadcast(materialize(counts.filter(F.col("n") > segment_size).select("key")))
    has_hot = bool(hot.limit(1).count())

    if not has_hot:
        outcomes, final = _fold(states.join(valid.select("key").distinct(), "key", "left_semi"), valid, repeat_ok)
    else:
        cold_cmds = valid.join(hot, "key", "left_anti")
        cold_states = states.join(cold_cmds.select("key").distinct(), "key", "left_semi")
        outcomes, final = _fold(cold_states, cold_cmds, repeat_ok)
        hot_out, hot_final = _fold_hot(states, valid.join(hot, "key", "left_semi"), hot, repeat_ok, segment_size)
        outcomes = outcomes.unionByName(hot_out)
        final = final.unionByName(hot_final)

    empty_row = [F.lit(None).cast(catalog.schema[f].dataType).alias(f) for f in ROW_FIELDS]
    rejected_out = rejected.select(
        "key", "seq", "op", "status", "deviceuid", "cmd_accountuid",
        F.lit(None).cast("boolean").alias("modifytime_supplied"),
        F.lit(None).cast("boolean").alias("accesstime_supplied"),
        *empty_row, "errors",
    )
    accepted = outcomes.withColumn("errors", F.array().cast("array<string>"))
    all_out = accepted.unionByName(rejected_out)

    untouched = catalog.join(final.select("key"), F.lower(catalog["fileuid"]) == final["key"], "left_anti")
    new_rows = final.filter("ex").select(F.col("key").alias("fileuid"), *ROW_FIELDS)
    snapshot = untouched.select(*FILE_COLUMNS).unionByName(new_rows.select(*FILE_COLUMNS))
    return AppliedBatch(outcomes=all_out.withColumnRenamed("key", "fileuid"), snapshot=snapshot)
