"""File catalog operators: lookups, listings, per-operation command jobs and legacy writers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclog.functions.checks import is_hash64, is_json_container, is_lower_uuid, is_uuid, sorted_names, upper_sha256
from synclog.functions.payload import change_payload
from synclog.operators.file_commands import ACCEPTED_STATUS, ROW_FIELDS, apply_file_commands
from synclog.operators.ranking import block_rank, range_rank
from synclog.schemas import EMPTY_ATTR, EMPTY_SHA, FILE_COLUMNS, PUBLIC_FILE_COLUMNS


def file_lookup(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up files by id (first column of ``keys``); deleted files are reported missing.

    One row per distinct lower-cased key: 422 for malformed ids, 404 when absent or
    deleted, else 200 with the public columns.  The lookup is a join, so a list of any
    length is one distributed pass.
    """
    k = keys.select(F.lower(F.col(keys.columns[0])).alias("key_text")).filter(F.col("key_text").isNotNull()).distinct()
    live = catalog.filter(~F.col("isdeleted")).select(F.lower("fileuid").alias("__k"), *PUBLIC_FILE_COLUMNS)
    j = k.join(live, (k["key_text"] == live["__k"]) & is_uuid(k["key_text"]), "left")
    status = F.when(~is_uuid("key_text"), 422).when(F.col("__k").isNull(), 404).otherwise(200)
    return j.select("key_text", status.cast("int").alias("status"), *PUBLIC_FILE_COLUMNS)


def files_by_createtime(catalog: DataFrame) -> DataFrame:
    """Every file, tombstones included, with its position by (createtime, fileuid)."""
    return range_rank(catalog, ["createtime", "fileuid"]).select(*FILE_COLUMNS, "rank")


def attr_hash(catalog: DataFrame) -> DataFrame:
    """Recomputed attribute hash of the raw text, and whether the stored one agrees."""
    h = upper_sha256("userattr")
    return catalog.select(
        "fileuid", h.alias("attrhash"), F.col("attrhash").alias("stored_attrhash"),
        F.coalesce(h == F.col("attrhash"), F.lit(False)).alias("matches"),
    )


def catalog_integrity_audit(catalog: DataFrame) -> DataFrame:
    """Catalog rows that break the catalog's own rules, with the failed check names."""
    problems = sorted_names(
        ("fileuid", ~is_lower_uuid("fileuid")),
        ("accountuid", ~is_lower_uuid("accountuid")),
        ("checksum", ~is_hash64("checksum")),
        ("userattr", ~is_json_container("userattr")),
        ("attrhash", ~F.coalesce(F.col("attrhash") == upper_sha256("userattr"), F.lit(False))),
    )
    return catalog.select("fileuid", problems.alias("problems")).filter(F.size("problems") > 0)


def conform_defaults(commands: DataFrame) -> DataFrame:
    """The complete row a fresh insert would store for each create command.

    Unsupplied columns take the catalog defaults; ``violations`` lists the required
    columns that are still null.
    """
    c = commands.filter(F.col("op") == "create").dropDuplicates(["seq"])
    now = F.col("request_time")
    ua = F.coalesce(F.col("userattr"), F.lit(EMPTY_ATTR))
    ids = {f: F.when(is_uuid(f), F.lower(f)).otherwise(F.col(f)) for f in ("fileuid", "accountuid")}
    return c.select(
        "seq",
        ids["fileuid"].alias("fileuid"),
        ids["accountuid"].alias("accountuid"),
        F.coalesce("isdir", F.lit(False)).alias("isdir"),
        F.coalesce("islink", F.lit(False)).alias("islink"),
        F.lit(False).alias("isdeleted"),
        F.coalesce("filesize", F.lit(0).cast("long")).alias("filesize"),
        F.coalesce("checksum", F.lit(EMPTY_SHA)).alias("checksum"),
        ua.alias("userattr"),
        upper_sha256(ua).alias("attrhash"),
        F.coalesce("changetime", now).alias("changetime"),
        "modifytime", "accesstime",
        F.coalesce("createtime", now).alias("createtime"),
        sorted_names(("fileuid", F.col("fileuid").isNull()), ("accountuid", F.col("accountuid").isNull())).alias("violations"),
    )


def _null_unless_accepted(outcomes: DataFrame, cols) -> list:
    ok = F.col("status").isin(*ACCEPTED_STATUS)
    return [F.when(ok, F.col(c)).alias(c) for c in cols]


def file_create(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Create files or revive tombstones; live files conflict (409)."""
    out = apply_file_commands(catalog, commands.filter(F.col("op") == "create")).outcomes
    return out.select("seq", "status", *_null_unless_accepted(out, ["fileuid", *ROW_FIELDS]))


def file_update_content(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Compare-and-swap on the checksum; the four content columns after each command."""
    out = apply_file_commands(catalog, commands.filter(F.col("op") == "content")).outcomes
    return out.select("seq", "status", *_null_unless_accepted(out, ["fileuid", "checksum", "filesize", "changetime", "modifytime"]))


def file_update_attributes(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Compare-and-swap on the attribute hash; attributes replaced byte for byte."""
    out = apply_file_commands(catalog, commands.filter(F.col("op") == "attributes")).outcomes
    return out.select("seq", "status", *_null_unless_accepted(out, ["fileuid", "userattr", "attrhash", "changetime"]))


def file_update_timestamps(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Unguarded change, modify and access time updates."""
    out = apply_file_commands(catalog, commands.filter(F.col("op") == "timestamps")).outcomes
    return out.select("seq", "status", *_null_unless_accepted(out, ["fileuid", "changetime", "modifytime", "accesstime"]))


def file_soft_delete(catalog: DataFrame, commands: DataFrame, repeat_ok: bool = False) -> DataFrame:
    """Mark files deleted; with ``repeat_ok`` a repeated delete succeeds without change."""
    out = apply_file_commands(catalog, commands.filter(F.col("op") == "delete"), repeat_ok=repeat_ok).outcomes
    ok = F.col("status").isin(*ACCEPTED_STATUS)
    return out.select(
        "seq", "status",
        F.when(F.col("status") != 422, F.col("fileuid")).alias("fileuid"),
        F.when(ok, F.col("changetime")).alias("changetime"),
    )


def assign_journal_ids(outcomes: DataFrame, last_id: int) -> DataFrame:
    """Journal ids for accepted outcomes: ``last_id`` + rank by seq, ranked in seq blocks."""
    accepted = outcomes.filter(F.col("status").isin(*ACCEPTED_STATUS))
    ranked = block_rank(accepted, "seq", rank_name="__r")
    return ranked.withColumn("journalid", F.lit(int(last_id)) + F.col("__r")).drop("__r")


def journal_entries(outcomes_with_ids: DataFrame) -> DataFrame:
    """Journal rows for accepted outcomes that carry their journal id."""
    return outcomes_with_ids.select(
        "journalid", "fileuid",
        F.col("cmd_accountuid").alias("accountuid"),
        "deviceuid",
        change_payload().alias("changes"),
        "changetime",
    )


def last_journal_id(journal: DataFrame) -> int:
    v = journal.agg(F.max("journalid")).first()[0]
    return int(v or 0)


def batch_statuses(catalog: DataFrame, commands: DataFrame, journal: DataFrame):
    """Apply a batch and number its journal entries; returns (outcomes with ids, batch, accepted)."""
    return batch_statuses_from(catalog, commands, last_journal_id(journal))


def batch_statuses_from(catalog: DataFrame, commands: DataFrame, last_id: int):
    """Like ``batch_statuses`` with the journal's last id given.

    Accepted outcomes carry their id from the blocked rank; the others are unioned back
    with a null id, so no join of the outcomes with their own ids is needed.
    """
    batch = apply_file_commands(catalog, commands)
    with_ids = assign_journal_ids(batch.outcomes, last_id)
    others = batch.outcomes.filter(~F.col("status").isin(*ACCEPTED_STATUS)).withColumn(
        "journalid", F.lit(None).cast("long"))
    return with_ids.unionByName(others), batch, with_ids


def command_status_summary(outcomes: DataFrame) -> DataFrame:
    """Count outcomes by operation and status, and how many wrote a journal entry."""
    return outcomes.groupBy("op", "status").agg(
        F.count(F.lit(1)).alias("commands"),
        F.sum(F.col("status").isin(*ACCEPTED_STATUS).cast("long")).alias("journal_entries"),
    )


def snapshot_change_capture(old: DataFrame, new: DataFrame, rule: str = "hash") -> DataFrame:
    """Change records from before and after images; one shuffle join on the file id.

    ``rule="hash"`` (current layout): emit a new row when the file is new, when either
    hash differs (null-safe), or when it was deleted before and is live now; a plain
    delete emits nothing.  ``rule="fingerprint"`` (block layout, rows with ``filehash``,
    ``fileblocks`` and ``ishidden``): emit when the file is new or when its row
    fingerprint or ``ishidden`` differs.
    """
    if rule == "fingerprint":
        from synclog.operators.legacy import row_fingerprint

        fo = row_fingerprint(old).select(F.lower("fileuid").alias("__k"), F.col("fingerprint").alias("o_fp"))
        fo = fo.join(old.select(F.lower("fileuid").alias("__k"), F.col("ishidden").alias("o_hid")), "__k")
        fn = new.join(row_fingerprint(new).select("fileuid", "fingerprint"), "fileuid")
        j = fn.join(fo, F.lower(fn["fileuid"]) == fo["__k"], "left")
        inserted = F.col("__k").isNull()
        changed = inserted | ~F.col("fingerprint").eqNullSafe(F.col("o_fp")) | ~F.col("ishidden").eqNullSafe(F.col("o_hid"))
        return j.filter(changed).select("fileuid", "accountuid", "filehash", "attrhash", "changetime",
                                        inserted.alias("inserted"))
    o = old.select(F.lower("fileuid").alias("__k"), F.col("checksum").alias("o_cs"),
                   F.col("attrhash").alias("o_ah"), F.col("isdeleted").alias("o_del"))
    j = new.join(o, F.lower(new["fileuid"]) == o["__k"], "left")
    inserted = F.col("__k").isNull()
    changed = (
        inserted
        | ~F.col("checksum").eqNullSafe(F.col("o_cs"))
        | ~F.col("attrhash").eqNullSafe(F.col("o_ah"))
        | (F.col("o_del") & ~F.col("isdeleted"))
    )
    return j.filter(changed).select("fileuid", "accountuid", "checksum", "attrhash", "changetime",
                                    inserted.alias("inserted"))


def _defaults_insert(c, now):
    ua = F.coalesce(c("userattr"), F.lit(EMPTY_ATTR))
    return {
        "accountuid": F.lower(c("accountuid")),
        "isdir": F.coalesce(c("isdir"), F.lit(False)),
        "islink": F.coalesce(c("islink"), F.lit(False)),
        "isdeleted": F.lit(False),
        "filesize": F.coalesce(c("filesize"), F.lit(0).cast("long")),
        "checksum": F.coalesce(c("checksum"), F.lit(EMPTY_SHA)),
        "userattr": ua,
        "attrhash": upper_sha256(ua),
        "changetime": F.coalesce(c("changetime"), now),
        "modifytime": c("modifytime"),
        "accesstime": c("accesstime"),
        "createtime": F.coalesce(c("createtime"), now),
    }


def file_insert_if_absent(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Insert the first create command per file id unless any row (even a tombstone) exists.

    The first command per key is a ``min_by`` aggregate, which combines map-side, so a
    hot key is reduced before the shuffle.
    """
    c = commands.filter((F.col("op") == "create") & is_uuid("fileuid") & is_uuid("accountuid"))
    c = c.withColumn("key", F.lower("fileuid"))
    fields = [x for x in c.columns if x != "key"]
    first = c.groupBy("key").agg(F.min_by(F.struct(*fields), F.col("seq")).alias("c")).select("key", "c.*")
    existing = catalog.select(F.lower("fileuid").alias("key"))
    new = first.join(existing, "key", "left_anti")
    row = _defaults_insert(F.col, F.col("request_time"))
    return new.select("seq", F.col("key").alias("fileuid"), *[row[f].alias(f) for f in ROW_FIELDS])


def _last_supplied(col_name: str, value=None):
    """Value of the latest command (by seq) that supplied ``col_name``; a partial aggregate."""
    v = F.col(col_name) if value is None else value
    return F.max_by(v, F.when(F.col(col_name).isNotNull(), F.col("seq")))


def file_patch(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Unguarded per-column overwrite of existing files by the latest supplying command.

    Each column is a ``max_by`` over the commands that supplied it, so the whole job is
    one aggregate with map-side combining, and a hot file is cheap.  A supplied
    ``userattr`` also sets ``attrhash`` to its hash, overriding a supplied ``attrhash``.
    """
    c = commands.filter(is_uuid("fileuid")).withColumn("key", F.lower("fileuid"))
    cols = ["accountuid", "isdir", "islink", "filesize", "checksum", "userattr",
            "changetime", "modifytime", "accesstime", "createtime"]
    attr_event = F.when(F.col("userattr").isNotNull(), upper_sha256("userattr")).otherwise(F.col("attrhash"))
    aggs = [_last_supplied(x).alias(f"p_{x}") for x in cols]
    aggs.append(F.max_by(attr_event, F.when(attr_event.isNotNull(), F.col("seq"))).alias("p_attrhash"))
    patches = c.groupBy("key").agg(*aggs)
    cat = catalog.withColumn("key", F.lower("fileuid"))
    j = cat.join(patches, "key", "inner")
    return j.select(
        "fileuid",
        *[F.coalesce(F.col(f"p_{x}"), F.col(x)).alias(x) if x in cols + ["attrhash"] else F.col(x) for x in ROW_FIELDS],
    )


def file_upsert_touch(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Insert new files or update the supplied columns of existing ones, stamping changetime.

    All commands for a file reduce to per-column "latest supplier" aggregates plus the
    first and last command, so the job is one aggregate and one join.
    """
    c = commands.filter(is_uuid("fileuid") & is_uuid("accountuid")).withColumn("key", F.lower("fileuid"))
    c = c.withColumn("accountuid", F.lower("accountuid"))
    cols = ["accountuid", "isdir", "islink", "filesize", "checksum", "userattr",
            "modifytime", "accesstime", "createtime"]
    fields = [x for x in c.columns if x != "key"]
    agg = c.groupBy("key").agg(
        *[_last_supplied(x).alias(f"p_{x}") for x in cols],
        F.min_by(F.struct(*fields), F.col("seq")).alias("first"),
        F.max("seq").alias("last_seq"),
        F.max_by(F.col("request_time"), F.col("seq")).alias("last_now"),
    )
    cat = catalog.withColumn("key", F.lower("fileuid")).withColumn("__ex", F.lit(True))
    j = agg.join(cat, "key", "left")
    exists = F.col("__ex").isNotNull()
    first_now = F.col("first.request_time")
    ins = _defaults_insert(lambda f: F.col(f"first.{f}"), first_now)
    only_first = F.col("last_seq") == F.col("first.seq")

    def final(x):
        base = F.when(exists, F.col(x)).otherwise(ins[x])
        if x in cols:
            return F.coalesce(F.col(f"p_{x}"), base)
        return base

    ua_final = final("userattr")
    attr = F.when(exists & F.col("p_userattr").isNull(), F.col("attrhash")).otherwise(upper_sha256(ua_final))
    changetime = F.when(~exists & only_first, ins["changetime"]).otherwise(F.col("last_now"))
    out = {x: final(x) for x in ROW_FIELDS}
    out["attrhash"] = attr
    out["changetime"] = changetime
    out["isdeleted"] = F.when(exists, F.col("isdeleted")).otherwise(F.lit(False))
    return j.select(F.coalesce(F.col("fileuid"), F.col("key")).alias("fileuid"), *[out[x].alias(x) for x in ROW_FIELDS])
