"""Content registry: sizes of stored blobs by name, with put, delete, lookup and purge.

Names compare exactly (case and spaces matter).  Put and delete do not depend on the
registry's state for their status, so every job here is an aggregate or a join: the
final row of a name is decided by its latest valid command (``max_by`` over seq, which
combines map-side, so a hot name costs one row per map task).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTENT_COLUMNS = ["name", "size", "createtime"]


def _valid(cmds: DataFrame) -> "F.Column":
    op = F.col("op")
    put_ok = (op == "put") & F.col("name").isNotNull() & (F.col("name") != "") & F.col("size").isNotNull()
    del_ok = (op == "delete") & F.col("name").isNotNull()
    return F.coalesce(put_ok | del_ok, F.lit(False))


def content_statuses(cmds: DataFrame) -> DataFrame:
    """Status of every command: 422 for a put without name or size, or a delete without name."""
    return cmds.select("seq", "op", "name", "size", "request_time",
                       F.when(_valid(cmds), 200).otherwise(422).cast("int").alias("status"))


def content_apply(registry: DataFrame, cmds: DataFrame) -> DataFrame:
    """The registry after the command log: per name, its latest valid command decides."""
    valid = cmds.filter(_valid(cmds))
    last = valid.groupBy("name").agg(
        F.max_by(F.struct("op", "size", "request_time"), F.col("seq")).alias("l")
    )
    kept = registry.join(last, "name", "left_anti")
    puts = last.filter(F.col("l.op") == "put").select(
        "name", F.col("l.size").alias("size"), F.col("l.request_time").alias("createtime")
    )
    return kept.select(*CONTENT_COLUMNS).unionByName(puts)


def content_upsert(registry: DataFrame, cmds: DataFrame) -> DataFrame:
    """Per put command: status, and for 200 the row right after it (size, createtime = now)."""
    st = content_statuses(cmds.filter(F.col("op") == "put"))
    ok = F.col("status") == 200
    return st.select("seq", "status", F.when(ok, F.col("name")).alias("name"),
                     F.when(ok, F.col("size")).alias("size"),
                     F.when(ok, F.col("request_time")).alias("createtime"))


def content_delete(registry: DataFrame, cmds: DataFrame) -> DataFrame:
    """Per delete command: status, and whether the name was registered just before it.

    Only deletes are applied, so a name existed before a valid delete exactly when that
    delete is the name's first and the registry holds the name.
    """
    st = content_statuses(cmds.filter(F.col("op") == "delete"))
    valid = st.filter(F.col("status") == 200)
    first = valid.groupBy("name").agg(F.min("seq").alias("first_seq"))
    reg = registry.select("name", F.lit(True).alias("__reg"))
    j = st.join(first, "name", "left").join(reg, "name", "left")
    existed = F.when(F.col("status") == 422, F.lit(None).cast("boolean")).otherwise(
        (F.col("seq") == F.col("first_seq")) & F.col("__reg").isNotNull()
    )
    return j.select("seq", "status", existed.alias("existed"))


def content_lookup(registry: DataFrame, names: DataFrame) -> DataFrame:
    """One row per distinct name: 404 when unregistered, else 200 with size and createtime."""
    n = names.select(F.col(names.columns[0]).alias("name")).filter(F.col("name").isNotNull()).distinct()
    j = n.join(registry.select("name", "size", "createtime", F.lit(True).alias("__hit")), "name", "left")
    return j.select("name", F.when(F.col("__hit").isNull(), 404).otherwise(200).cast("int").alias("status"),
                    "size", "createtime")


def content_exists(registry: DataFrame, probes: DataFrame) -> DataFrame:
    """Which probe names are registered, and whether any is (the same on every row)."""
    p = probes.select(F.col(probes.columns[0]).alias("name")).filter(F.col("name").isNotNull()).distinct()
    hits = p.join(registry.select("name"), "name", "left_semi").select("name", F.lit(True).alias("registered"))
    flagged = p.join(hits, "name", "left").select("name", F.coalesce("registered", F.lit(False)).alias("registered"))
    any_registered = bool(hits.limit(1).count())
    return flagged.withColumn("any_registered", F.lit(any_registered))


def table_purge(df: DataFrame, predicate) -> DataFrame:
    """Hard-delete the rows where ``predicate`` holds; a null predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def purge_created_after(registry: DataFrame, cutoff: int) -> DataFrame:
    """Remove rows created after ``cutoff`` (epoch seconds): the newer rows go."""
    return table_purge(registry, F.col("createtime") > F.lit(int(cutoff)))
