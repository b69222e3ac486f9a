"""Sync-read jobs over the change journal.

The request arguments come from ``sync_requests``: the valid request with the smallest
``request_id`` (of the wanted mode) supplies cursor, device, account and file list.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from synclog.operators import journal as J
from synclog.plans.publish import published
from synclog.sources import journal_log
from synclog.sources.tables import read_table


def sample_request(spark: SparkSession, tables_dir: str, mode=None) -> dict:
    """Arguments of the first valid sync request (of ``mode`` when given)."""
    req = J.valid_sync_requests(read_table(spark, tables_dir, "sync_requests"))
    if mode is not None:
        req = req.filter(F.col("mode") == mode)
    row = req.orderBy("request_id").limit(1).collect()
    if not row:
        return {"cursor": 0, "device": None, "account": None, "files": None}
    r = row[0]
    return {"cursor": r["cursor"], "device": r["deviceuid"], "account": r["accountuid"], "files": r["fileuids"]}


def _journal(spark, tables_dir, log):
    """The journal table with what jobs have appended to the folder ``log``."""
    journal = read_table(spark, tables_dir, "change_journal")
    return journal.unionByName(journal_log.appended(spark, log)) if log else journal


def journal_since(spark, tables_dir, log=None):
    p = sample_request(spark, tables_dir)
    return J.journal_since(_journal(spark, tables_dir, log), p["cursor"], p["device"], p["account"], p["files"])


def journal_tail(spark, tables_dir, log=None):
    p = sample_request(spark, tables_dir, "tail")
    return J.journal_tail(_journal(spark, tables_dir, log), p["cursor"], p["device"], p["account"], p["files"])


def journal_latest(spark, tables_dir, log=None):
    p = sample_request(spark, tables_dir, "latest")
    return J.journal_latest(_journal(spark, tables_dir, log), p["cursor"], p["device"], p["account"], p["files"])


def journal_high_water(spark, tables_dir):
    p = sample_request(spark, tables_dir)
    return J.journal_high_water(read_table(spark, tables_dir, "change_journal"), p["cursor"])


def changed_files_snapshot(spark, tables_dir):
    p = sample_request(spark, tables_dir)
    return J.changed_files_snapshot(
        read_table(spark, tables_dir, "change_journal"), read_table(spark, tables_dir, "file_catalog"), p["cursor"]
    )


def requested_files(spark, tables_dir):
    """Every file id named in any sync request, as a one-column DataFrame."""
    req = read_table(spark, tables_dir, "sync_requests")
    return (
        req.select(F.explode("fileuids").alias("fileuid"))
        .filter(J.is_uuid("fileuid"))
        .select(F.lower("fileuid").alias("fileuid"))
        .distinct()
    )


def file_history(spark, tables_dir):
    return J.file_history(read_table(spark, tables_dir, "change_journal"), requested_files(spark, tables_dir))


def journal_changes_decode(spark, tables_dir):
    return J.journal_changes_decode(read_table(spark, tables_dir, "change_journal"))


def sync_request_fanout(spark, tables_dir, out=None):
    """Entries for every valid request; the invalid ones are published with status 422."""
    requests = read_table(spark, tables_dir, "sync_requests")
    published(spark, {"refused": J.sync_request_status(requests).filter("status = 422")}, out)
    return J.sync_fanout(read_table(spark, tables_dir, "change_journal"), requests)
