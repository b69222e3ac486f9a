"""Multipart uploads: split objects into parts, and replay upload lifecycles.

An upload is opened by a start with at least two parts, and closed by a successful
complete or an abort.  Whether a complete's manifest is acceptable does not depend on
the upload's state (the part store is given), so manifests are checked with joins, and
the open/closed state before each event is a running ``last(..., ignorenulls)`` over the
upload's events in seq order.  An object is the listed parts' bytes in part order.  It is
handled as pieces, never as one value, so it may have any size; bytes move only after the
manifests have been validated on sizes and ETags.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclog.operators.chunks import digests

DEFAULT_MIN_PART_BYTES = 5 * 1024 * 1024


def multipart_split(objects: DataFrame, numparts: int) -> DataFrame:
    """Cut each object into ``numparts`` parts of ceil(L/n) bytes (trailing parts may be empty)."""
    if numparts is None or numparts < 2:
        return objects.select(
            "name", F.lit(0).alias("part"), "data", F.lit(0).cast("long").alias("size"), F.lit("").alias("etag")
        ).filter(F.lit(False))
    n = int(numparts)
    length = F.octet_length("data")
    step = F.ceil(length / F.lit(n)).cast("int")
    parts = objects.select("name", "data", step.alias("s"), length.alias("L"),
                           F.explode(F.sequence(F.lit(1), F.lit(n))).alias("part"))
    start = (F.col("part") - 1) * F.col("s")
    count = F.greatest(F.least(F.col("part") * F.col("s"), F.col("L")) - start, F.lit(0))
    piece = F.when(count > 0, F.substring(F.col("data"), start + 1, count)).otherwise(F.lit(b"").cast("binary"))
    out = parts.select("name", F.col("part").cast("int").alias("part"), piece.alias("data"))
    return out.select("name", "part", "data", F.octet_length("data").cast("long").alias("size"),
                      F.md5("data").alias("etag"))


def manifest_checks(events: DataFrame, parts: DataFrame, min_part_bytes: int) -> DataFrame:
    """Per complete event: whether its manifest is acceptable (state-independent)."""
    comp = events.filter(F.col("action") == "complete").select("seq", "uploadid", "manifest")
    entries = comp.select("seq", "uploadid", F.posexplode_outer("manifest").alias("pos", "m")).select(
        "seq", "uploadid", F.col("m.part").alias("part"), F.col("m.etag").alias("etag"))
    # Retried identical copies of a part count once.  Sizes are taken first, so no bytes are shuffled.
    sizes = parts.select("uploadid", "part", "etag", F.octet_length("data").alias("bytes"))
    stored = sizes.groupBy("uploadid", "part", "etag").agg(F.max("bytes").alias("bytes"))
    j = entries.join(stored, ["uploadid", "part", "etag"], "left")
    w = Window.partitionBy("seq")
    per = j.withColumn("top", F.max("part").over(w)).groupBy("seq").agg(
        F.count("part").alias("n"),
        F.countDistinct("part").alias("nd"),
        F.sum(F.col("bytes").isNull().cast("int")).alias("missing"),
        F.sum(((F.col("part") < F.col("top")) & (F.col("bytes") < F.lit(int(min_part_bytes)))).cast("int")).alias("small"),
    )
    ok = (F.col("n") > 0) & (F.col("n") == F.col("nd")) & (F.col("missing") == 0) & (F.col("small") == 0)
    return per.select("seq", F.coalesce(ok, F.lit(False)).alias("manifest_ok"))


def replay_uploads(events: DataFrame, parts: DataFrame, min_part_bytes: int = DEFAULT_MIN_PART_BYTES) -> DataFrame:
    """Status of every upload event, and the open state before it.

    start: 200 (opens) when numparts >= 2, else 422.  complete: 404 unless open, 400 when
    the manifest is empty, repeats a part, names a part not stored with that ETag, or
    lists a part below ``min_part_bytes`` that is not the highest; else 200 (closes).
    abort: 404 unless open, else 200 (closes).
    """
    checked = events.join(manifest_checks(events, parts, min_part_bytes), "seq", "left")
    start_ok = (F.col("action") == "start") & F.coalesce(F.col("numparts") >= 2, F.lit(False))
    closes = (F.col("action") == "abort") | ((F.col("action") == "complete") & F.coalesce(F.col("manifest_ok"), F.lit(False)))
    effect = F.when(start_ok, F.lit(True)).when(closes, F.lit(False))
    w = Window.partitionBy("uploadid").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    with_state = checked.withColumn("open_before", F.coalesce(F.last(effect, ignorenulls=True).over(w), F.lit(False)))
    a, is_open = F.col("action"), F.col("open_before")
    status = (
        F.when(a == "start", F.when(start_ok, 200).otherwise(422))
        .when(~is_open, 404)
        .when(a == "abort", 200)
        .when(a == "complete", F.when(F.coalesce(F.col("manifest_ok"), F.lit(False)), 200).otherwise(400))
    )
    return with_state.withColumn("status", status.cast("int"))


def listed_pieces(completes: DataFrame, parts: DataFrame) -> DataFrame:
    """The listed parts of each accepted complete as pieces of its object, keyed by seq.

    Places are worked out on sizes; bytes move once, to the entries that list them.  Identical
    copies of a part count once.  An empty object keeps one empty piece.
    """
    part_key = ["uploadid", "part", "etag"]
    entries = completes.select("seq", "uploadid", F.explode("manifest").alias("m")).select(
        "seq", "uploadid", F.col("m.part").alias("part"), F.col("m.etag").alias("etag"))
    sizes = parts.groupBy(*part_key).agg(F.max(F.octet_length("data")).cast("long").alias("bytes"))
    whole = Window.partitionBy("seq")
    upto = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = entries.join(sizes, part_key).select(
        "seq", *part_key, "bytes", (F.sum("bytes").over(upto) - F.col("bytes")).alias("start"),
        F.sum("bytes").over(whole).alias("object_size"), (F.min("part").over(whole) == F.col("part")).alias("first"))
    placed = placed.filter((F.col("bytes") > 0) | (F.col("first") & (F.col("object_size") == 0)))
    stored = parts.select(*part_key, "data").dropDuplicates(part_key)
    return placed.join(stored, part_key).select("seq", "start", "data", "object_size")


def multipart_complete(events: DataFrame, parts: DataFrame, min_part_bytes: int = DEFAULT_MIN_PART_BYTES) -> DataFrame:
    """One row per complete event: status, and the object's size and SHA-256 when accepted."""
    comp = replay_uploads(events, parts, min_part_bytes).filter(F.col("action") == "complete")
    objects = digests(listed_pieces(comp.filter(F.col("status") == 200), parts), "seq")
    return comp.join(objects, "seq", "left").select(
        "seq", "uploadid", "name", "status", F.col("object_size").alias("size"), F.col("object_sha256").alias("sha256"))


def last_completes(events: DataFrame, parts: DataFrame, min_part_bytes: int = DEFAULT_MIN_PART_BYTES) -> DataFrame:
    """Per object name, its accepted complete with the largest seq."""
    ok = replay_uploads(events, parts, min_part_bytes).filter((F.col("action") == "complete") & (F.col("status") == 200))
    last = ok.groupBy("name").agg(F.max_by(F.struct("seq", "event_time", "uploadid", "manifest"), F.col("seq")).alias("l"))
    return last.select("name", "l.*")


def multipart_abort(events: DataFrame, parts: DataFrame, min_part_bytes: int = DEFAULT_MIN_PART_BYTES) -> DataFrame:
    """One row per abort: status and how many distinct part numbers it drops."""
    replay = replay_uploads(events, parts, min_part_bytes)
    ab = replay.filter(F.col("action") == "abort")
    counts = parts.groupBy("uploadid").agg(F.countDistinct("part").alias("n"))
    j = ab.join(counts, "uploadid", "left")
    dropped = F.when(F.col("status") == 200, F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0))
    return j.select("seq", "uploadid", "status", dropped.cast("long").alias("parts_dropped"))


def aborted_parts_removed(events: DataFrame, parts: DataFrame, min_part_bytes: int = DEFAULT_MIN_PART_BYTES) -> DataFrame:
    """The part store without the parts of successfully aborted uploads."""
    replay = replay_uploads(events, parts, min_part_bytes)
    gone = replay.filter((F.col("action") == "abort") & (F.col("status") == 200)).select("uploadid").distinct()
    return parts.join(gone, "uploadid", "left_anti")


def _final_state(events: DataFrame, parts: DataFrame, min_part_bytes: int) -> DataFrame:
    replay = replay_uploads(events, parts, min_part_bytes)
    effective = replay.filter(F.col("status") == 200)
    last = effective.groupBy("uploadid").agg(F.max_by(F.struct("action", "name", "numparts", "event_time"), F.col("seq")).alias("l"))
    last_start = effective.filter(F.col("action") == "start").groupBy("uploadid").agg(
        F.max_by(F.struct("name", "numparts", "event_time"), F.col("seq")).alias("s"))
    any_start = events.filter(F.col("action") == "start").select("uploadid").distinct().withColumn("started_any", F.lit(True))
    return last.join(last_start, "uploadid", "left").join(any_start, "uploadid", "full")


def multipart_incomplete(events: DataFrame, parts: DataFrame, min_part_bytes: int = DEFAULT_MIN_PART_BYTES) -> DataFrame:
    """Uploads still open after the last event, with the name, size and time of their start."""
    st = _final_state(events, parts, min_part_bytes)
    return st.filter(F.col("l.action") == "start").select(
        "uploadid", F.col("s.name").alias("name"), F.col("s.numparts").alias("numparts"),
        F.col("s.event_time").alias("started"))


def upload_session_status(events: DataFrame, parts: DataFrame, min_part_bytes: int = DEFAULT_MIN_PART_BYTES) -> DataFrame:
    """Final state of every upload id seen in events or parts, with its stored parts and bytes."""
    st = _final_state(events, parts, min_part_bytes)
    state = (
        F.when(F.col("l.action") == "complete", "completed")
        .when(F.col("l.action") == "abort", "aborted")
        .when(F.col("l.action") == "start", "open")
        .when(F.col("started_any"), "refused")
        .otherwise("unknown")
    )
    one_per_part = parts.groupBy("uploadid", "part").agg(F.min_by(F.octet_length("data"), F.col("etag")).alias("b"))
    stored = one_per_part.groupBy("uploadid").agg(F.count(F.lit(1)).alias("parts"), F.sum("b").alias("bytes"))
    ids = events.select("uploadid").unionByName(parts.select("uploadid")).distinct()
    j = ids.join(st.select("uploadid", state.alias("state")), "uploadid", "left").join(stored, "uploadid", "left")
    return j.select("uploadid", F.coalesce("state", F.lit("unknown")).alias("state"),
                    F.coalesce("parts", F.lit(0)).cast("long").alias("parts"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
