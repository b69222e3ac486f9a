"""Find and mend what went wrong: damaged objects, lost journal entries, refused edits, mass changes; erase accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclog.functions.checks import is_hash64
from synclog.operators.file_commands import ACCEPTED_STATUS
from synclog.operators.journal import change_fields
from synclog.operators.ranking import last_before, range_rank
from synclog.session import materialize

# Names no device, so every device reads the entry as another one's.
NO_DEVICE = "00000000-0000-0000-0000-000000000000"
DAY = 86_400


def object_scrub(objects: DataFrame, contents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every stored object's size and hash, held against its name, its registered size and the live files that use it.

    ``intact`` is null for names that are no hash.  Bytes are hashed where they are read and never shuffled.
    """
    read = objects.select("name", F.octet_length("data").cast("long").alias("size"), F.upper(F.sha2("data", 256)).alias("sha256"))
    used = catalog.filter(~F.col("isdeleted")).groupBy(F.col("checksum").alias("name"), "filesize").agg(F.count(F.lit(1)).alias("n"))
    other = F.when(~F.col("filesize").eqNullSafe(F.col("size")), F.col("n"))
    number = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias
    counted = read.join(used, "name", "left").groupBy("name", "size", "sha256").agg(number("n")("files"), number(other)("wrong_size_files"))
    registered = contents.groupBy("name").agg(F.max("size").alias("registered_size"))
    intact = F.when(is_hash64("name"), F.upper("name") == F.col("sha256"))
    return counted.join(registered, "name", "left").select(
        "name", "size", "sha256", intact.alias("intact"), "registered_size", "files", "wrong_size_files")


def missing_entries(catalog: DataFrame, journal: DataFrame) -> DataFrame:
    """Entries that tell devices what the journal never said of a file, numbered from 1 by file id.

    The journal's word on a file is the newest checksum and attribute hash it names, and whether its
    newest entry deleted the file.  Once these entries are appended, none is missing.
    """
    newest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("journalid")))
    told = journal.select("fileuid", "journalid", change_fields("changes").alias("c")).select(
        "fileuid", "journalid", "c.checksum", "c.attrhash", F.coalesce("c.isdeleted", F.lit(False)).alias("gone")).groupBy("fileuid").agg(
        newest("checksum").alias("told_checksum"), newest("attrhash").alias("told_attrhash"), F.max_by("gone", "journalid").alias("told_gone"))
    told_gone = F.coalesce("told_gone", F.lit(False))
    differs = ~F.col("checksum").eqNullSafe(F.col("told_checksum")) | ~F.col("attrhash").eqNullSafe(F.col("told_attrhash"))
    untold = catalog.join(told, "fileuid", "left").filter(F.when(F.col("isdeleted"), ~told_gone).otherwise(told_gone | differs))
    state = F.when(F.col("isdeleted"), F.lit('{"isdeleted":true}')).otherwise(
        F.to_json(F.struct("checksum", "attrhash", "changetime", "createtime")))
    entries = untold.select("fileuid", "accountuid", F.lit(NO_DEVICE).alias("deviceuid"), state.alias("changes"), "changetime")
    return range_rank(entries, ["fileuid"], "journalid").select("journalid", "fileuid", "accountuid", "deviceuid", "changes", "changetime")


def account_erase(accounts: DataFrame, catalog: DataFrame, journal: DataFrame, contents: DataFrame, objects: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Erase deleted accounts with their files, entries, and the content that only they used.

    Returns (table_name, row_key) of every removed row, and what is left of the five tables.
    An entry goes if it names an erased account or a removed file.  Content stays while any
    remaining file, deleted or not, or any remaining entry names it.
    """
    erased = accounts.filter("isdeleted").select("accountuid", F.lit(True).alias("__erased")).distinct()
    files = materialize(catalog.join(erased, "accountuid", "left"))
    removed_files = files.filter("__erased").select("fileuid", F.lit(True).alias("__removed")).distinct()
    entries = materialize(
        journal.join(erased, "accountuid", "left").join(removed_files, "fileuid", "left")
        .withColumn("__gone", F.coalesce("__erased", "__removed", F.lit(False))).withColumn("__name", change_fields("changes")["checksum"]))
    uses = files.select(F.col("checksum").alias("name"), F.coalesce("__erased", F.lit(False)).alias("gone")).unionByName(
        entries.select(F.col("__name").alias("name"), F.col("__gone").alias("gone")))
    unused = materialize(uses.filter(F.col("name").isNotNull()).groupBy("name").agg(F.bool_and("gone").alias("gone")).filter("gone").select("name"))
    gone = {
        "account_registry": accounts.filter("isdeleted").select("accountuid"),
        "file_catalog": files.filter("__erased").select("fileuid"),
        "change_journal": entries.filter("__gone").select("journalid"),
        "content_registry": contents.select("name").join(unused, "name", "left_semi"),
        "blob_objects": objects.select("name").join(unused, "name", "left_semi"),
    }
    removed = None
    for table, keys in gone.items():
        part = keys.select(F.lit(table).alias("table_name"), F.col(keys.columns[0]).cast("string").alias("row_key"))
        removed = part if removed is None else removed.unionByName(part)
    return removed, {
        "account_registry": accounts.filter(~F.coalesce("isdeleted", F.lit(False))),
        "file_catalog": files.filter(F.col("__erased").isNull()).select(*catalog.columns),
        "change_journal": entries.filter(~F.col("__gone")).select(*journal.columns),
        "content_registry": contents.join(unused, "name", "left_anti").select(*contents.columns),
        "blob_objects": objects.join(unused, "name", "left_anti").select(*objects.columns),
    }


def bulk_changes(outcomes: DataFrame, commands: DataFrame, gap: int, threshold: int) -> DataFrame:
    """Bursts in which one device overwrote or deleted at least ``threshold`` files.

    ``outcomes``: statuses and journal ids of the applied ``commands``.  A burst goes on while the
    device's next change comes at most ``gap`` seconds after the one before.  ``restore_to`` is the
    last journal position before the burst.
    """
    times = commands.filter(F.col("op").isin("content", "delete")).select("seq", "request_time").dropDuplicates(["seq"])
    acts = materialize(
        outcomes.filter(F.col("status").isin(*ACCEPTED_STATUS) & F.col("op").isin("content", "delete"))
        .select("seq", "op", "fileuid", "deviceuid", "journalid").join(times, "seq"))
    device = ["deviceuid"]
    moments = last_before(acts.select(*device, "request_time").distinct(), "request_time", device, {"previous": F.col("request_time")}, DAY)
    fresh = F.when(F.coalesce(F.col("request_time") - F.col("previous") > gap, F.lit(True)), F.col("request_time"))
    moments = last_before(moments.withColumn("fresh", fresh), "request_time", device, {"running": F.col("fresh")}, DAY)
    bursts = acts.join(moments.select(*device, "request_time", F.coalesce("fresh", "running").alias("started")), [*device, "request_time"])
    per_file = bursts.groupBy(*device, "started", "fileuid").agg(
        F.max("request_time").alias("ended"), F.min("journalid").alias("first"), F.bool_or(F.col("op") == "delete").alias("deleted"))
    return per_file.groupBy(*device, "started").agg(
        F.max("ended").alias("ended"), F.count(F.lit(1)).alias("files"), F.count_if("deleted").alias("deleted_files"),
        (F.min("first") - 1).alias("restore_to")).filter(F.col("files") >= threshold)


def sync_conflicts(outcomes: DataFrame, commands: DataFrame, catalog: DataFrame) -> DataFrame:
    """Edits refused by their hash guard, each with the command that had changed the guarded hash before it.

    ``outcomes``: the file row after every one of ``commands`` that was applied to ``catalog``.
    ``outdated`` tells an edit of a real older version from one whose guard never fitted.
    """
    hashes = {"content": "checksum", "attributes": "attrhash"}
    accepted = F.col("status").isin(*ACCEPTED_STATUS)
    steps = outcomes.filter(accepted | (F.col("status") == 412)).select("seq", "op", "status", "fileuid", "deviceuid", *hashes.values())
    start = catalog.select(F.lower("fileuid").alias("fileuid"), *[F.col(h).alias(f"start_{h}") for h in hashes.values()])
    steps = materialize(last_before(steps, "seq", ["fileuid"], {f"old_{h}": F.col(h) for h in hashes.values()}).join(start, "fileuid", "left"))
    changed = lambda h: accepted & ~F.col(h).eqNullSafe(F.coalesce(f"old_{h}", f"start_{h}"))
    winners = last_before(steps, "seq", ["fileuid"], {op: F.when(changed(h), F.struct("seq", "deviceuid")) for op, h in hashes.items()})
    sent = commands.filter(F.col("op").isin(*hashes)).select("seq", F.col("ifmatch").alias("expected")).dropDuplicates(["seq"])
    of_op = lambda content, attributes: F.when(F.col("op") == "content", F.col(content)).otherwise(F.col(attributes))
    refused = winners.filter("status = 412").join(sent, "seq").withColumns(
        {"current": of_op("checksum", "attrhash"), "winner": of_op("content", "attributes"), "first": of_op("start_checksum", "start_attrhash")})
    # When each value of each hash was first seen; a guard met later had been right once.
    seen = None
    for op, h in hashes.items():
        values = steps.filter(accepted).groupBy("fileuid", F.lit(op).alias("op"), F.col(h).alias("expected")).agg(F.min("seq").alias("since"))
        seen = values if seen is None else seen.unionByName(values)
    outdated = F.coalesce(F.col("expected") == F.col("first"), F.lit(False)) | F.coalesce(F.col("since") < F.col("seq"), F.lit(False))
    return refused.join(seen, ["fileuid", "op", "expected"], "left").select(
        "seq", "op", "fileuid", "deviceuid", "expected", "current", F.col("winner.seq").alias("winner_seq"),
        F.col("winner.deviceuid").alias("winner_device"), outdated.alias("outdated"))
