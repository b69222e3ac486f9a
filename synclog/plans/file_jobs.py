"""File catalog jobs over the service's tables."""

import os
import uuid

from pyspark.sql import functions as F

from synclog.functions.payload import change_payload
from synclog.operators import files as FO
from synclog.operators.file_commands import ACCEPTED_STATUS, validate_file_commands
from synclog.plans.publish import published
from synclog.schemas import FILE_COLUMNS
from synclog.session import checkpoint_dir
from synclog.sources import journal_log
from synclog.sources.tables import read_table


def _cat(spark, d):
    return read_table(spark, d, "file_catalog")


def _cmds(spark, d):
    return read_table(spark, d, "file_commands")


def file_command_batch_apply(spark, d, out=None):
    """Status and journal id of every distinct command; the new catalog and journal entries are published with them."""
    def tables():
        outcomes, batch, with_ids = FO.batch_statuses(_cat(spark, d), _cmds(spark, d), read_table(spark, d, "change_journal"))
        return {
            "outcomes": outcomes.select("seq", "status", "journalid"),
            "catalog": batch.snapshot.select(*FILE_COLUMNS),
            "journal": FO.journal_entries(with_ids),
        }

    return published(spark, tables, out)["outcomes"]


def journal_append(spark, d, log=None):
    """The journal entries of the batch, appended to the journal that the table and the folder ``log`` hold together.

    Runs with one ``log`` never share an id.  By default the log is a fresh folder on the shared checkpoint store.
    """
    journal = read_table(spark, d, "change_journal")
    _, _, accepted = FO.batch_statuses_from(_cat(spark, d), _cmds(spark, d), 0)
    return journal_log.append(spark, journal, FO.journal_entries(accepted), log or os.path.join(checkpoint_dir(spark), f"journal-{uuid.uuid4().hex}"))


def change_payload_job(spark, d):
    """The JSON delta of every accepted command of the batch."""
    batch = FO.apply_file_commands(_cat(spark, d), _cmds(spark, d))
    acc = batch.outcomes.filter(F.col("status").isin(*ACCEPTED_STATUS))
    return acc.select("seq", "op", change_payload().alias("changes"))


def command_status_summary(spark, d):
    batch = FO.apply_file_commands(_cat(spark, d), _cmds(spark, d))
    return FO.command_status_summary(batch.outcomes)


def snapshot_change_capture(spark, d):
    cat = _cat(spark, d)
    batch = FO.apply_file_commands(cat, _cmds(spark, d))
    return FO.snapshot_change_capture(cat, batch.snapshot)


def file_command_validate(spark, d):
    return validate_file_commands(_cmds(spark, d))


def file_create(spark, d):
    return FO.file_create(_cat(spark, d), _cmds(spark, d))


def file_update_content(spark, d):
    return FO.file_update_content(_cat(spark, d), _cmds(spark, d))


def file_update_attributes(spark, d):
    return FO.file_update_attributes(_cat(spark, d), _cmds(spark, d))


def file_update_timestamps(spark, d):
    return FO.file_update_timestamps(_cat(spark, d), _cmds(spark, d))


def file_soft_delete(spark, d):
    return FO.file_soft_delete(_cat(spark, d), _cmds(spark, d))


def file_lookup(spark, d):
    """Look up every file id that the command log names (malformed ones included)."""
    return FO.file_lookup(_cat(spark, d), _cmds(spark, d).select("fileuid"))


def files_by_createtime(spark, d):
    return FO.files_by_createtime(_cat(spark, d))


def attr_hash(spark, d):
    return FO.attr_hash(_cat(spark, d))


def catalog_integrity_audit(spark, d):
    return FO.catalog_integrity_audit(_cat(spark, d))


def conform_defaults(spark, d):
    return FO.conform_defaults(_cmds(spark, d))


def file_insert_if_absent(spark, d):
    return FO.file_insert_if_absent(_cat(spark, d), _cmds(spark, d))


def file_patch(spark, d):
    return FO.file_patch(_cat(spark, d), _cmds(spark, d))


def file_upsert_touch(spark, d):
    return FO.file_upsert_touch(_cat(spark, d), _cmds(spark, d))
