"""Writers and readers for the retired catalog layouts.

The directory-tree layout kept ``filename``/``parentuid``, free-form ``userdefinedattr``
and ``tags`` on the file row and in a ``metadata`` side table; the block layout kept a
block list and fingerprinted each row with SHA-1.  Existing data in those layouts is
still read and migrated with these operators.
"""

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclog.functions.checks import upper_sha256
from synclog.schemas import EMPTY_ATTR, EMPTY_SHA


def _filtered(files: DataFrame, account: Optional[str], parent: Optional[str], fileuid: Optional[str]) -> DataFrame:
    cond = F.lit(True)
    if account is not None:
        cond = cond & (F.col("accountuid") == F.lit(account))
    if parent is not None:
        cond = cond & (F.col("parentuid") == F.lit(parent))
    if fileuid is not None:
        cond = cond & (F.col("fileuid") == F.lit(fileuid))
    return files.filter(cond)


def file_attrs_filter(files: DataFrame, account=None, parent=None, fileuid=None) -> DataFrame:
    """fileuid and userdefinedattr under any AND-ed subset of the three equalities.

    With no filter every row is returned, deleted ones included.
    """
    return _filtered(files, account, parent, fileuid).select("fileuid", "userdefinedattr")


def file_tags_filter(files: DataFrame, account=None, parent=None, fileuid=None) -> DataFrame:
    """fileuid and tags under any AND-ed subset of the three equalities."""
    return _filtered(files, account, parent, fileuid).select("fileuid", "tags")


def sibling_insert_unique(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows inserted: one per (filename, parentuid, accountuid) not already taken.

    Nulls compare equal, so two roots with one name collide.  Within ``rows`` the one
    with the smallest ``seq`` wins a key; the first row per key is a ``min_by`` aggregate
    and the existence test a null-safe anti join (an equi-join, not a nested loop).
    """
    keys = ["filename", "parentuid", "accountuid"]
    fields = [c for c in rows.columns if c not in keys]
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*fields), F.col("seq")).alias("r")).select(*keys, "r.*")
    taken = files.select(*[F.col(k).alias(f"t_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        e = first[k].eqNullSafe(taken[f"t_{k}"])
        cond = e if cond is None else cond & e
    return first.join(taken, cond, "left_anti").select(*rows.columns)


def _latest(col: str) -> Column:
    return F.max_by(F.col(col), F.when(F.array_contains("supplied", col), F.col("seq")))


def metadata_update(files: DataFrame, cmds: DataFrame):
    """Overwrite userdefinedattr and/or tags of existing files; returns (statuses, rows).

    A command naming neither column is 422; an unknown file is 404; otherwise 200.  The
    latest supplier of each column wins (a supplied null is stored).
    """
    has = F.array_contains("supplied", "userdefinedattr") | F.array_contains("supplied", "tags")
    ids = files.select("fileuid", F.lit(True).alias("__hit"))
    st = cmds.join(ids, "fileuid", "left").select(
        "seq", "fileuid",
        F.when(~F.coalesce(has, F.lit(False)), 422).when(F.col("__hit").isNull(), 404).otherwise(200).cast("int").alias("status"))
    ok = cmds.join(st.filter(F.col("status") == 200).select("seq"), "seq", "left_semi")
    patch = ok.groupBy("fileuid").agg(
        _latest("userdefinedattr").alias("p_u"), F.max(F.array_contains("supplied", "userdefinedattr").cast("int")).alias("s_u"),
        _latest("tags").alias("p_t"), F.max(F.array_contains("supplied", "tags").cast("int")).alias("s_t"))
    rows = files.join(patch, "fileuid").select(
        *[c for c in files.columns if c not in ("userdefinedattr", "tags")],
        F.when(F.col("s_u") == 1, F.col("p_u")).otherwise(F.col("userdefinedattr")).alias("userdefinedattr"),
        F.when(F.col("s_t") == 1, F.col("p_t")).otherwise(F.col("tags")).alias("tags"),
    )
    return st, rows.select(*files.columns)


def metadata_upsert(metadata: DataFrame, cmds: DataFrame) -> DataFrame:
    """Upsert userdefinedattr and tags into the side table; resets update and creation dates.

    ``cmds`` carry ``seq``, ``fileuid``, the two values, ``supplied`` and ``request_time``.  The latest command per file decides the two dates.
    Commands without a file id are ignored: the side table's key cannot be null.
    """
    agg = cmds.filter(F.col("fileuid").isNotNull()).groupBy("fileuid").agg(
        _latest("userdefinedattr").alias("p_u"), F.max(F.array_contains("supplied", "userdefinedattr").cast("int")).alias("s_u"),
        _latest("tags").alias("p_t"), F.max(F.array_contains("supplied", "tags").cast("int")).alias("s_t"),
        F.max_by("request_time", "seq").alias("ts"))
    j = agg.join(metadata, "fileuid", "left")
    out = j.select(
        "fileuid",
        F.when(F.col("s_u") == 1, F.col("p_u")).otherwise(F.col("userdefinedattr")).alias("userdefinedattr"),
        F.when(F.col("s_t") == 1, F.col("p_t")).otherwise(F.col("tags")).alias("tags"),
        F.col("ts").alias("creationdate"),
        F.col("ts").alias("lasttableupdatedate"),
    )
    untouched = metadata.join(agg.select("fileuid"), "fileuid", "left_anti")
    return untouched.select(*out.columns).unionByName(out)


def _pg_text(c: Column, kind: str) -> Column:
    if kind == "bool":
        return F.when(c, F.lit("t")).when(~c, F.lit("f"))
    if kind == "array":
        return F.concat(F.lit("{"), F.array_join(c, ","), F.lit("}"))
    return c.cast("string")


# The thirteen columns of the block-layout fingerprint, in hashing order.
FINGERPRINT_COLUMNS = [
    ("fileuid", "text"), ("accountuid", "text"), ("isdir", "bool"), ("islink", "bool"),
    ("isdeleted", "bool"), ("userattr", "text"), ("fileblocks", "array"), ("filesize", "text"),
    ("filehash", "text"), ("changetime", "text"), ("modifytime", "text"), ("accesstime", "text"),
    ("createtime", "text"),
]


def row_fingerprint(files_g2: DataFrame) -> DataFrame:
    """SHA-1 of the thirteen columns joined with no separator, as ``\\x`` + lower-case hex.

    Nulls vanish from the text, booleans print as t/f and block lists as {a,b}.
    """
    text = F.concat_ws("", *[_pg_text(F.col(c), k) for c, k in FINGERPRINT_COLUMNS])
    return files_g2.select("fileuid", F.concat(F.lit("\\x"), F.sha1(text)).alias("fingerprint"),
                           text.alias("fingerprint_text"))


def _guard(prev: Column, stored: Column, dl: Column) -> Column:
    return F.when(prev.isNotNull(), F.coalesce(prev == stored, F.lit(False))).otherwise(stored.isNull() | dl)


def _replace_codes(states: DataFrame, c: DataFrame) -> DataFrame:
    """(seq, code) for commands keyed by ``key``, folded in seq order from ``states``.

    ``states``: key, ex, del, fh, ah.  Codes: 1 insert, 2 replace, P failed guard.
    """
    fields = ["seq", "prevfilehash", "prevattrhash", "new_fh", "new_ah"]
    grouped = c.groupBy("key").agg(F.array_sort(F.collect_set(F.struct(*fields))).alias("cmds"))
    j = grouped.join(states, "key", "left")
    init = F.struct(F.coalesce("ex", F.lit(False)).alias("ex"), F.coalesce("del", F.lit(False)).alias("del"),
                    F.col("fh").alias("fh"), F.col("ah").alias("ah"), F.lit("").alias("codes"))

    def step(st, x):
        ok = _guard(x["prevfilehash"], st["fh"], st["del"]) & _guard(x["prevattrhash"], st["ah"], st["del"])
        code = F.when(~st["ex"], F.lit("1")).when(ok, F.lit("2")).otherwise(F.lit("P"))
        take = code != "P"
        return F.struct(F.lit(True).alias("ex"), F.when(take, F.lit(False)).otherwise(st["del"]).alias("del"),
                        F.when(take, x["new_fh"]).otherwise(st["fh"]).alias("fh"),
                        F.when(take, x["new_ah"]).otherwise(st["ah"]).alias("ah"),
                        F.concat(st["codes"], code).alias("codes"))

    folded = j.select("cmds", F.aggregate("cmds", init, step)["codes"].alias("codes"))
    return folded.select(F.posexplode("cmds").alias("pos", "x"), "codes").select(
        F.col("x.seq").alias("seq"), F.substring("codes", F.col("pos") + 1, 1).alias("code"))


def file_replace_guarded(files: DataFrame, cmds: DataFrame, segment_size: int = 8192) -> DataFrame:
    """Replace whole rows when both previous hashes pass; returns per-command statuses and rows.

    A supplied previous hash must equal the stored one; an omitted one passes only when
    the stored hash is null or the row is a tombstone.  Absent files are inserted (201);
    replaced rows (200) take the command's columns, omitted ones reset to defaults, and
    are undeleted; failed guards are 412.  ``cmds`` have one row per seq.  Per file the
    commands are folded in seq order over the (exists, deleted, filehash, attrhash)
    state, one status character per command; the row after an accepted command depends
    only on the command.  Files with more than ``segment_size`` commands are cut into
    segments whose entry states come from ``replace_segment_entries``, so no task folds
    more than ``segment_size`` commands of one file.
    """
    now = F.col("request_time")
    ua = F.coalesce(F.col("userattr"), F.lit(EMPTY_ATTR))
    c = cmds.withColumn("new_fh", F.coalesce(F.col("filehash"), F.lit(EMPTY_SHA))).withColumn("new_ah", upper_sha256(ua))
    c = c.withColumn("key", F.col("fileuid"))
    st = files.select(F.col("fileuid").alias("key"), F.lit(True).alias("ex"), F.col("isdeleted").alias("del"),
                      F.col("filehash").alias("fh"), F.col("attrhash").alias("ah"))
    hot = c.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > segment_size).select("key")
    if hot.limit(1).count() == 0:
        codes = _replace_codes(st, c)
    else:
        from synclog.operators.ranking import block_rank
        from synclog.operators.segments import replace_segment_entries
        from synclog.session import materialize

        cold = c.join(hot, "key", "left_anti")
        codes = _replace_codes(st.join(cold.select("key").distinct(), "key", "left_semi"), cold)
        hc = block_rank(c.join(hot, "key", "left_semi"), "seq", ["key"], rank_name="__rk")
        hc = materialize(hc.withColumn("seg", F.floor((F.col("__rk") - 1) / segment_size).cast("long")).drop("__rk"))
        entry = replace_segment_entries(hc, st.join(hot, "key", "left_semi"))
        gkey = F.concat_ws("#", F.col("key"), F.col("seg").cast("string"))
        codes = codes.unionByName(_replace_codes(
            entry.select(gkey.alias("key"), "ex", "del", "fh", "ah"), hc.withColumn("key", gkey)))
    status = F.when(F.col("code") == "1", 201).when(F.col("code") == "2", 200).otherwise(412).cast("int")
    out = c.join(codes, "seq").withColumn("status", status)
    ok = F.col("status") != 412
    row = {
        "accountuid": F.col("accountuid"), "isdir": F.coalesce("isdir", F.lit(False)),
        "islink": F.coalesce("islink", F.lit(False)), "isdeleted": F.lit(False),
        "filesize": F.coalesce("filesize", F.lit(0).cast("long")), "filehash": F.col("new_fh"),
        "userattr": ua, "attrhash": F.col("new_ah"), "changetime": F.coalesce("changetime", now),
        "modifytime": F.col("modifytime"), "accesstime": F.col("accesstime"),
        "createtime": F.coalesce("createtime", now),
    }
    return out.select("seq", "fileuid", "status", *[F.when(ok, v).alias(k) for k, v in row.items()])
