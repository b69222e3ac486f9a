"""Upkeep of the store: usage per account, journal compaction, restore plans, unused content."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclog.operators.journal import change_fields
from synclog.schemas import EMPTY_SHA, JOURNAL_COLUMNS


def account_storage_usage(catalog: DataFrame, accounts: DataFrame, contents: DataFrame) -> DataFrame:
    """Files and bytes of every account that is registered or owns a file.

    ``file_bytes`` adds up the live files; ``stored_bytes`` counts content that several of an
    account's files share once.  Rows are combined per account and content before any join.
    """
    live = ~F.col("isdeleted")
    per_content = catalog.groupBy("accountuid", F.when(live, F.col("checksum")).alias("name")).agg(
        F.count_if(live).alias("live"), F.count_if(~live).alias("deleted"),
        F.sum(F.when(live, F.col("filesize"))).alias("bytes"))
    owned = per_content.join(contents.select("name", "size"), "name", "left").groupBy("accountuid").agg(
        *[F.sum(c).alias(c) for c in ("live", "deleted", "bytes", "size")])
    known = accounts.select("accountuid", F.lit(True).alias("known")).distinct()
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return owned.join(known, "accountuid", "full").select(
        "accountuid", F.coalesce("known", F.lit(False)).alias("known"),
        number("live").alias("live_files"), number("deleted").alias("deleted_files"),
        number("bytes").alias("file_bytes"), number("size").alias("stored_bytes"))


def journal_compact(journal: DataFrame, through: int) -> DataFrame:
    """The journal without entries up to ``through`` that no latest-per-file read can return.

    Such a read leaves out one device.  So of each file and account only the newest entries of
    the two devices that wrote last can be an answer; entries after ``through`` all stay.
    """
    old = F.col("journalid") <= F.lit(int(through))
    keys = ["fileuid", "accountuid", "deviceuid"]
    newest = journal.groupBy(*keys).agg(
        F.max("journalid").alias("journalid"),
        F.max_by(F.when(old, F.struct("changes", "changetime")), "journalid").alias("entry"))
    last_first = Window.partitionBy("fileuid", "accountuid").orderBy(F.desc("journalid"))
    answers = newest.withColumn("place", F.row_number().over(last_first)).filter((F.col("place") <= 2) & old)
    return journal.filter(~old).select(*JOURNAL_COLUMNS).unionByName(
        answers.select("journalid", *keys, "entry.*"))


def restore_plan(journal: DataFrame, catalog: DataFrame, objects: DataFrame, through: int) -> DataFrame:
    """State of every file as of entry ``through``, and whether its bytes are still stored.

    The newest entry tells whether the file was deleted, the newest one naming a checksum its
    content.  ``differs`` marks files whose catalog row is missing or says otherwise.
    """
    entries = journal.filter(F.col("journalid") <= F.lit(int(through))).select(
        "fileuid", "journalid", change_fields("changes").alias("c"))
    past = entries.select("fileuid", "journalid", "c.checksum", F.coalesce("c.isdeleted", F.lit(False)).alias("gone")).groupBy("fileuid").agg(
        F.max("journalid").alias("journalid"), F.max_by("gone", "journalid").alias("deleted"),
        F.max_by("checksum", F.when(F.col("checksum").isNotNull(), F.col("journalid"))).alias("checksum"))
    now = catalog.select("fileuid", F.col("isdeleted").alias("now_deleted"), F.col("checksum").alias("now_checksum"))
    same = F.col("now_deleted").eqNullSafe(F.col("deleted")) & (
        F.col("checksum").isNull() | F.col("now_checksum").eqNullSafe(F.col("checksum")))
    # Empty content needs no object.  Its files, and those without content, get a key of their own,
    # so that the join does not send them all to one task.
    empty = F.coalesce(F.col("checksum") == EMPTY_SHA, F.lit(False))
    needs_object = F.col("checksum").isNotNull() & ~empty
    compared = past.join(now, "fileuid", "left").withColumn("differs", ~same).withColumn(
        "object", F.when(needs_object, F.col("checksum")).otherwise(F.col("fileuid")))
    stored = objects.select(F.col("name").alias("object"), F.lit(True).alias("stored")).distinct()
    return compared.join(stored, "object", "left").select(
        "fileuid", "journalid", "deleted", "checksum", "differs",
        (empty | (needs_object & F.col("stored").isNotNull())).alias("restorable"))


def unused_content(catalog: DataFrame, contents: DataFrame, objects: DataFrame, uploads: DataFrame, cutoff: int) -> DataFrame:
    """Names stored or registered that no file has as checksum, with the bytes their objects take.

    Deleted files count as users, since they can be revived.  Names registered or uploaded at or
    after ``cutoff`` are left alone: a file may still be about to refer to them.
    """
    registered = contents.select("name", "createtime", F.lit(True).alias("registered"))
    stored = objects.select("name", F.octet_length("data").cast("long").alias("bytes"), F.lit(True).alias("stored"))
    recent = uploads.filter(F.col("event_time") >= F.lit(int(cutoff))).select("name")
    names = registered.join(stored, "name", "full").filter(F.coalesce(F.col("createtime") < F.lit(int(cutoff)), F.lit(True)))
    return names.join(catalog.select(F.col("checksum").alias("name")).distinct(), "name", "left_anti").join(
        recent.distinct(), "name", "left_anti").select(
        "name", F.coalesce("registered", F.lit(False)).alias("registered"), F.coalesce("stored", F.lit(False)).alias("stored"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes_freed"))
