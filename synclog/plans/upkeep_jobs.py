"""Upkeep jobs over the service's tables."""

from synclog.operators import upkeep as U
from synclog.plans.journal_jobs import sample_request
from synclog.plans.publish import published
from synclog.session import materialize
from synclog.sources.tables import read_table

# Content registered or uploaded since 2026-04-01 00:00:00 UTC is never swept.
SWEEP_CUTOFF = 1775001600


def account_storage_usage(spark, d):
    return U.account_storage_usage(*[read_table(spark, d, t) for t in ("file_catalog", "account_registry", "content_registry")])


def journal_compact(spark, d, out=None):
    """The journal compacted up to the cursor of the first valid sync request, as published."""
    small = U.journal_compact(read_table(spark, d, "change_journal"), sample_request(spark, d)["cursor"])
    return published(spark, {"journal": small}, out)["journal"]


def restore_plan(spark, d):
    """What it takes to go back to the cursor of the first valid sync request."""
    tables = [read_table(spark, d, t) for t in ("change_journal", "file_catalog", "blob_objects")]
    return U.restore_plan(*tables, sample_request(spark, d)["cursor"])


def unused_content_sweep(spark, d, out=None):
    """Names removed; the object store and the registry are published without them."""
    contents, objects = read_table(spark, d, "content_registry"), read_table(spark, d, "blob_objects")
    removed = materialize(U.unused_content(
        read_table(spark, d, "file_catalog"), contents, objects, read_table(spark, d, "upload_events"), SWEEP_CUTOFF))
    left = {name: table.join(removed.select("name"), "name", "left_anti") for name, table in (("objects", objects), ("contents", contents))}
    return published(spark, {"removed": removed, **left}, out)["removed"]
