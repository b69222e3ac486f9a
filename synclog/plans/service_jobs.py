"""The whole service as one job: every request of the log, whatever its route."""

from pyspark.sql import functions as F

from synclog.operators import accounts as A
from synclog.operators import content as C
from synclog.operators import files as FO
from synclog.operators import service as S
from synclog.plans.publish import published
from synclog.schemas import FILE_COLUMNS
from synclog.session import materialize
from synclog.sources import requests as R
from synclog.sources.tables import read_table


def request_log_replay(spark, d, out=None):
    """Response status of every request; the four tables afterwards and the undecodable requests are published.

    Requests count one at a time in seq order.  A journal read sees the entries that earlier
    requests wrote.  Unknown routes get 404, unless their body cannot be decoded (400).
    """
    def tables():
        raw = read_table(spark, d, "raw_requests")
        journal = read_table(spark, d, "change_journal")
        # Decoding is the costliest work per row and every kind of request reads it: do it once.
        decoded = R.request_decode(raw, keep_nulls=True).withColumn("request_time", F.floor(F.unix_micros("received_at") / 1000000).cast("long"))
        decoded = materialize(decoded)
        good = decoded.filter(F.col("status").isNull())

        typed = materialize(R.file_command_ingest(raw))
        outcomes, batch, accepted = FO.batch_statuses(
            read_table(spark, d, "file_catalog"), typed.filter(F.col("status").isNull()).drop("status", "errors"), journal)
        accounts = materialize(S.account_requests(good))
        account_statuses, registry = A.apply_account_commands(
            read_table(spark, d, "account_registry"), accounts.filter(F.col("refused").isNull()).drop("refused"))
        contents = S.content_requests(good)
        reads = S.journal_requests(good)

        def responses(stored):
            written = stored["file_outcomes"].filter(F.col("journalid").isNotNull())
            returned = S.entries_returned(journal, written, reads)
            none = F.lit(None).cast("long")
            answered = stored["file_outcomes"].select("seq", "status", "journalid", none.alias("entries"))
            for part in (
                typed.filter(F.col("status").isNotNull()).select("seq", "status"),
                accounts.filter(F.col("refused").isNotNull()).select("seq", F.col("refused").alias("status")),
                stored["account_statuses"].select("seq", "status"),
                C.content_statuses(contents).select("seq", "status"),
            ):
                answered = answered.unionByName(part.select("seq", "status", none.alias("journalid"), none.alias("entries")))
            answered = answered.unionByName(returned.select(F.col("request_id").alias("seq"), F.lit(200).alias("status"), none.alias("journalid"), "entries"))
            # A sync request without an answer broke the rules.
            rest = F.when(F.col("op").isNull(), 404).otherwise(422)
            every = decoded.select("seq", "op", F.col("status").alias("undecodable"))
            return every.join(answered, "seq", "left").select(
                "seq", "op", F.coalesce("undecodable", "status", rest).cast("int").alias("status"), "journalid", "entries")

        return {
            "quarantine": raw.join(decoded.filter(F.col("status") == 400).select("seq"), "seq", "left_semi"),
            "file_outcomes": outcomes.select("seq", "status", "journalid", "fileuid", F.col("cmd_accountuid").alias("accountuid"), "deviceuid"),
            "catalog": batch.snapshot.select(*FILE_COLUMNS),
            "journal": FO.journal_entries(accepted),
            "account_statuses": account_statuses,
            "accounts": registry,
            "contents": C.content_apply(read_table(spark, d, "content_registry"), contents),
            "responses": responses,
        }

    return published(spark, tables, out)["responses"]
