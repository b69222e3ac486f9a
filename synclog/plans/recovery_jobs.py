"""Recovery jobs over the service's tables."""

import os
import uuid

from synclog.operators import files as FO
from synclog.operators import recovery as R
from synclog.plans.publish import published
from synclog.session import checkpoint_dir
from synclog.sources import journal_log
from synclog.sources.tables import read_table

# A device that overwrites or deletes three files or more with pauses of at most a day is reported.
BURST_GAP = 86_400
BURST_FILES = 3


def object_scrub(spark, d):
    return R.object_scrub(*[read_table(spark, d, t) for t in ("blob_objects", "content_registry", "file_catalog")])


def journal_repair(spark, d, log=None):
    """The missing entries, appended to the journal that the table and the folder ``log`` hold together."""
    journal = read_table(spark, d, "change_journal")
    log = log or os.path.join(checkpoint_dir(spark), f"journal-{uuid.uuid4().hex}")
    known = journal.unionByName(journal_log.appended(spark, log))
    return journal_log.append(spark, journal, R.missing_entries(read_table(spark, d, "file_catalog"), known), log)


def account_erase(spark, d, out=None):
    """Every removed row; the five remaining tables are published with the list."""
    def tables():
        names = ("account_registry", "file_catalog", "change_journal", "content_registry", "blob_objects")
        removed, left = R.account_erase(*[read_table(spark, d, t) for t in names])
        return {"removed": removed, **left}

    return published(spark, tables, out)["removed"]


def bulk_change_alert(spark, d):
    commands = read_table(spark, d, "file_commands")
    outcomes, _, _ = FO.batch_statuses(read_table(spark, d, "file_catalog"), commands, read_table(spark, d, "change_journal"))
    return R.bulk_changes(outcomes, commands, BURST_GAP, BURST_FILES)


def sync_conflicts(spark, d):
    catalog, commands = read_table(spark, d, "file_catalog"), read_table(spark, d, "file_commands")
    return R.sync_conflicts(FO.apply_file_commands(catalog, commands).outcomes, commands, catalog)
