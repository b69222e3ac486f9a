"""Account and content registry jobs over the service's tables."""

from pyspark.sql import functions as F

from synclog.operators import accounts as A
from synclog.operators import content as C
from synclog.plans.publish import published
from synclog.sources.tables import read_table

# Cutoff of the purge job: rows created after 2026-04-01 00:00:00 UTC are removed.
PURGE_CUTOFF = 1775001600


def _reg(spark, d):
    return read_table(spark, d, "account_registry")


def _acmds(spark, d):
    return read_table(spark, d, "account_commands")


def account_command_apply(spark, d, out=None):
    """The account registry after the whole command log, published with every command's status."""
    def tables():
        statuses, final = A.apply_account_commands(_reg(spark, d), _acmds(spark, d))
        return {"accounts": final, "statuses": statuses}

    return published(spark, tables, out)["accounts"]


def _account_op(spark, d, op):
    statuses, _ = A.apply_account_commands(_reg(spark, d), _acmds(spark, d).filter(F.col("op") == op))
    return statuses.select("seq", "status", "changed")


def account_insert(spark, d):
    return _account_op(spark, d, "insert")


def account_update(spark, d):
    return _account_op(spark, d, "update")


def account_upsert(spark, d):
    return _account_op(spark, d, "upsert")


def account_lookup(spark, d):
    """Look up every account id named by the account command log."""
    return A.account_lookup(_reg(spark, d), _acmds(spark, d).select("accountuid"))


def _creg(spark, d):
    return read_table(spark, d, "content_registry")


def _ccmds(spark, d):
    return read_table(spark, d, "content_commands")


def content_command_apply(spark, d, out=None):
    """The content registry after the whole command log, as published."""
    return published(spark, {"contents": C.content_apply(_creg(spark, d), _ccmds(spark, d))}, out)["contents"]


def content_upsert(spark, d):
    return C.content_upsert(_creg(spark, d), _ccmds(spark, d))


def content_delete(spark, d):
    return C.content_delete(_creg(spark, d), _ccmds(spark, d))


def content_lookup(spark, d):
    """Look up every name the content command log mentions."""
    return C.content_lookup(_creg(spark, d), _ccmds(spark, d).select("name"))


def content_exists(spark, d):
    """Probe every name the content command log mentions."""
    return C.content_exists(_creg(spark, d), _ccmds(spark, d).select("name"))


def table_purge(spark, d, out=None):
    """The content registry without rows created after the cutoff, as published."""
    return published(spark, {"contents": C.purge_created_after(_creg(spark, d), PURGE_CUTOFF)}, out)["contents"]
