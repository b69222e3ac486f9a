"""Incremental sync reads over the change journal.

A sync request names a cursor (the last journal id the device has seen), the calling
device, and an account and/or a list of files.  The journal is append-only and ordered
by ``journalid``; all reads filter on ``journalid > cursor`` first so the predicate
reaches the Parquet scan and skips row groups written before the cursor.
"""

import re
from typing import Iterable, Optional, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclog.functions.checks import STRICT_JSON, is_json_object, is_uuid
from synclog.operators.ranking import block_rank

FEED_COLUMNS = ["journalid", "fileuid", "accountuid", "changes", "changetime"]
TAIL_LIMIT = 50

FileList = Optional[Union[Iterable[str], DataFrame]]
_UUID_TEXT = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")


def _is_uuid_text(v) -> bool:
    return v is not None and _UUID_TEXT.fullmatch(v) is not None


def request_status(cursor, device, account=None, files=None, require_scope=True) -> Optional[int]:
    """422 when a single request breaks the sync request rules, else None."""
    if cursor is None or cursor < 0 or not _is_uuid_text(device):
        return 422
    if account is not None and not _is_uuid_text(account):
        return 422
    if files is not None and not isinstance(files, DataFrame):
        files = list(files)
        if any(not _is_uuid_text(f) for f in files):
            return 422
        if not files:
            files = None
    if require_scope and account is None and files is None:
        return 422
    return None


def _passing(journal: DataFrame, cursor: int, device: Optional[str], account: Optional[str], files: FileList) -> DataFrame:
    """Entries with journalid > cursor, not written by ``device``, in scope of account/files."""
    cond: Column = F.col("journalid") > F.lit(int(cursor))
    if device is not None:
        cond = cond & ~F.lower(F.col("deviceuid")).eqNullSafe(F.lit(device.lower()))
    if account is not None:
        cond = cond & (F.lower(F.col("accountuid")) == F.lit(account.lower()))
    out = journal.filter(cond)
    if files is None:
        return out
    if isinstance(files, DataFrame):
        keys = files.select(F.lower(F.col(files.columns[0])).alias("__f")).distinct()
        return out.join(keys, F.lower(out["fileuid"]) == keys["__f"], "left_semi")
    wanted = sorted({f.lower() for f in files})
    return out.filter(F.lower(F.col("fileuid")).isin(wanted))


def _empty(journal: DataFrame, cols) -> DataFrame:
    return journal.select(*cols).filter(F.lit(False))


def journal_since(journal: DataFrame, cursor: int, device: str, account: Optional[str] = None,
                  files: FileList = None) -> DataFrame:
    """Every entry after ``cursor`` by other devices, for the account and/or files if given.

    This is the lossless feed: unlike the tail it has no limit.
    """
    if request_status(cursor, device, account, files, require_scope=False):
        return _empty(journal, FEED_COLUMNS)
    return _passing(journal, cursor, device, account, files).select(*FEED_COLUMNS)


def journal_tail(journal: DataFrame, cursor: int, device: str, account: Optional[str] = None,
                 files: FileList = None, limit: int = TAIL_LIMIT) -> DataFrame:
    """The ``limit`` newest passing entries (not the next ones after the cursor), oldest first.

    Plans as a top-k (TakeOrderedAndProject); ``rank`` numbers the kept rows by ascending id.
    """
    cols = FEED_COLUMNS + ["rank"]
    if request_status(cursor, device, account, files):
        return _empty(journal.withColumn("rank", F.lit(0)), cols)
    newest = _passing(journal, cursor, device, account, files).orderBy(F.desc("journalid")).limit(limit)
    return newest.withColumn("rank", F.row_number().over(Window.orderBy("journalid")).cast("int")).select(*cols)


def newest_per_file(df: DataFrame, cols=FEED_COLUMNS, keys=("fileuid",)) -> DataFrame:
    """Per key, the row with the largest journalid.

    Written as an aggregate of ``max_by`` so partial aggregation keeps one row per key and
    map task before the shuffle; a hot file costs no more than any other.
    """
    payload = [c for c in cols if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("journalid")).alias("__e"))
    return picked.select(*keys, "__e.*").select(*cols)


def journal_latest(journal: DataFrame, cursor: int, device: str, account: Optional[str] = None,
                   files: FileList = None) -> DataFrame:
    """Per file, the newest entry that passes the filters; the device filter applies first.

    An older entry from another device is returned even when the caller's own device wrote
    a newer one.  Deltas are not merged and there is no limit.
    """
    if request_status(cursor, device, account, files):
        return _empty(journal, FEED_COLUMNS)
    return newest_per_file(_passing(journal, cursor, device, account, files))


def journal_high_water(journal: DataFrame, cursor: int) -> DataFrame:
    """Highest journal id per file after the cursor, from any device and account."""
    return (
        journal.filter(F.col("journalid") > F.lit(int(cursor)))
        .groupBy("fileuid")
        .agg(F.max("journalid").alias("journalid"))
    )


def changed_files_snapshot(journal: DataFrame, catalog: DataFrame, cursor: int) -> DataFrame:
    """Files changed after the cursor with their current catalog rows, tombstones included.

    The high-water mark is aggregated before the join.  ``fileuid`` comes from the catalog
    side, so an entry for a file the catalog lacks keeps only its journalid.
    """
    hw = journal_high_water(journal, cursor).withColumnRenamed("fileuid", "__jf")
    joined = hw.join(catalog, hw["__jf"] == catalog["fileuid"], "left")
    return joined.select("journalid", *[catalog[c] for c in catalog.columns])


def file_history(journal: DataFrame, files: FileList) -> DataFrame:
    """The full history of the listed files: every entry, any device or account.

    ``rank`` numbers each file's entries by ascending journalid with a blocked rank, so the
    history of a hot file is ranked by many tasks.
    """
    cols = ["journalid", "fileuid", "accountuid", "deviceuid", "changes", "changetime"]
    if files is None:
        return _empty(journal.withColumn("rank", F.lit(0)), cols + ["rank"])
    hist = _passing(journal, -1, None, None, files).select(*cols)
    ranked = block_rank(hist, "journalid", ["fileuid"])
    return ranked.select(*cols, F.col("rank").cast("int").alias("rank"))


def _text(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _flag(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def _whole_number(v: Column) -> Column:
    """A JSON integer, or a string of digits."""
    digits = F.when(_text(v).rlike(r"\A[0-9]+\z"), _text(v).try_cast("bigint"))
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint")).otherwise(digits)


CHANGE_FIELDS = {"checksum": _text, "attrhash": _text, "isdeleted": _flag, "changetime": _whole_number,
                 "modifytime": _whole_number, "accesstime": _whole_number, "createtime": _whole_number}


def change_fields(changes) -> Column:
    """The typed fields of a JSON delta, null where absent or of another type.

    Text that is not one JSON object has none.  Of a repeated key the last value counts.
    """
    raw = F.from_json(changes, ", ".join(f"{name} variant" for name in CHANGE_FIELDS), STRICT_JSON)
    raw = F.when(is_json_object(changes), raw)
    return F.struct(*[typed(raw[name]).alias(name) for name, typed in CHANGE_FIELDS.items()])


def journal_changes_decode(journal: DataFrame) -> DataFrame:
    """Typed columns from each entry's JSON delta; times may be numbers or quoted digits."""
    return journal.select("journalid", change_fields("changes").alias("c"), F.col("changetime").alias("entry_changetime")).select(
        "journalid", "c.checksum", "c.attrhash", "c.isdeleted", F.col("c.changetime").alias("delta_changetime"),
        "c.modifytime", "c.accesstime", "c.createtime", "entry_changetime")


def valid_sync_requests(requests: DataFrame) -> DataFrame:
    """Requests that pass the rules, with ids lower-cased and empty file lists as absent."""
    files_ok = F.coalesce(F.forall(F.col("fileuids"), lambda x: is_uuid(x)), F.lit(True))
    has_files = F.coalesce(F.size("fileuids") > 0, F.lit(False))
    ok = (
        (F.col("cursor") >= 0)
        & is_uuid("deviceuid")
        & (F.col("accountuid").isNull() | is_uuid("accountuid"))
        & files_ok
        & (F.col("accountuid").isNotNull() | has_files)
    )
    return requests.filter(ok).select(
        "request_id", "mode", "cursor",
        F.lower("deviceuid").alias("deviceuid"),
        F.lower("accountuid").alias("accountuid"),
        F.when(has_files, F.array_distinct(F.transform("fileuids", lambda x: F.lower(x)))).alias("fileuids"),
    )


def sync_request_status(requests: DataFrame) -> DataFrame:
    """One row per request: status 422 when invalid, else null."""
    ok = valid_sync_requests(requests).select("request_id", F.lit(True).alias("__ok"))
    return requests.select("request_id").join(ok, "request_id", "left").select(
        "request_id", F.when(F.col("__ok").isNull(), F.lit(422)).cast("int").alias("status")
    )


def _answer_entries(journal: DataFrame, keys, limit: int) -> DataFrame:
    """Per ``keys`` the entries that can be among the ``limit`` newest of a request, whichever device it leaves out.

    A request leaves out one device only.  Of the ``limit`` newest entries of each device it skips at most ``limit``,
    so its answer is found in the newest ``2 * limit`` of these.  A join on the keys therefore does not
    grow with the history of a hot file or account.  ``__n`` counts from the newest.
    """
    def position(*by):
        return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("journalid")))

    ends = journal.withColumn("__n", position(*keys, "__d")).filter(F.col("__n") <= limit)
    return ends.withColumn("__n", position(*keys)).filter(F.col("__n") <= 2 * limit)


def sync_fanout(journal: DataFrame, requests: DataFrame, tail_limit: int = TAIL_LIMIT) -> DataFrame:
    """Answer a whole table of sync requests with joins instead of one query per request.

    Requests join the journal on what they name: an account, files (the list exploded), or both.
    Cursor and device are residual predicates, so the joins stay equi-joins (no nested loop).  Per
    request, ``tail`` keeps the newest ``tail_limit`` entries and ``latest`` the newest per file.

    The answers of ``latest`` can be far larger than the journal, as every request for a large account
    returns all its files.  They leave the join complete and are never shuffled.
    """
    req = valid_sync_requests(requests)
    # Every answer lies after the smallest cursor, so that bound is pushed to the journal
    # scan: row groups written before every request's cursor are skipped.
    low = req.agg(F.min("cursor")).first()[0]
    if low is None:
        low = -1
    j = journal.filter(F.col("journalid") > F.lit(int(low))).select(
        F.lower("fileuid").alias("__f"),
        F.lower("accountuid").alias("__a"),
        F.lower("deviceuid").alias("__d"),
        *FEED_COLUMNS,
    )
    asked = req.select(
        "request_id", "mode", "cursor", "deviceuid", F.col("accountuid").alias("__ra"), F.explode_outer("fileuids").alias("__rf"))
    scopes = {
        ("__a",): F.col("__rf").isNull(),
        ("__f",): F.col("__ra").isNull(),
        ("__f", "__a"): F.col("__rf").isNotNull() & F.col("__ra").isNotNull(),
    }
    out_cols = ["request_id", *FEED_COLUMNS]
    tail = latest = None
    for keys, named in scopes.items():
        wanted = asked.filter(named).select("request_id", "mode", "cursor", "deviceuid", *[F.col(f"__r{k[-1]}").alias(k) for k in keys])
        for mode in ("tail", "latest"):
            mine = wanted.filter(F.col("mode") == mode).drop("mode")
            entries = j.join(mine.select(*keys).distinct(), list(keys), "left_semi")
            after = F.col("journalid") > F.col("cursor")
            if mode == "tail":
                hits = mine.join(_answer_entries(entries, keys, tail_limit), list(keys))
                hits = hits.filter(after & ~F.col("__d").eqNullSafe(F.col("deviceuid"))).select(*out_cols)
                tail = hits if tail is None else tail.unionByName(hits)
            else:
                # Per file the newest entry, and the newest by another device for requests of the first one's device.
                by_file = [*keys, "fileuid"]
                newest_first = Window.partitionBy(*by_file).orderBy("__n")
                pair = _answer_entries(entries, by_file, 1).withColumn("__first", F.first("__d").over(newest_first))
                skips_first = F.col("__first").eqNullSafe(F.col("deviceuid"))
                hits = mine.join(pair, list(keys)).filter(after & (skips_first == (F.col("__n") == 2))).select(*out_cols)
                latest = hits if latest is None else latest.unionByName(hits)
    newest = F.row_number().over(Window.partitionBy("request_id").orderBy(F.desc("journalid")))
    tail = tail.withColumn("__r", newest).filter(F.col("__r") <= tail_limit).select(*out_cols)
    return tail.unionByName(latest)
