"""Request decoding and audit jobs over the service's tables."""

from pyspark.sql import functions as F

from synclog.operators.audit import RELATIONS, reference_audit
from synclog.plans.publish import published
from synclog.sources import requests as R
from synclog.sources.tables import read_table


def request_decode(spark, d, out=None):
    """Decoded requests; those that cannot be decoded are stored as they came."""
    raw = read_table(spark, d, "raw_requests")
    decoded = R.request_decode(raw)
    published(spark, {"quarantine": raw.join(decoded.filter("status = 400").select("seq"), "seq", "left_semi")}, out)
    return decoded.select("seq", "op", "path_arg", "status", "fields", "dropped", "ifmatch")


def file_command_ingest(spark, d, out=None):
    """Typed file commands; good rows and quarantined ones are published as separate tables."""
    rows = R.file_command_ingest(read_table(spark, d, "raw_requests"))
    good = rows.filter(F.col("status").isNull()).drop("status", "errors")
    published(spark, {"file_commands": good, "quarantine": rows.filter(F.col("status").isNotNull())}, out)
    return rows


def reference_audit_job(spark, d):
    names = {t for rel in RELATIONS for t in (rel[0], rel[3])}
    return reference_audit({n: read_table(spark, d, n) for n in names})
