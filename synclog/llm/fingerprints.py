"""Context-triggered piecewise hashing: fingerprints that stay alike when part of a text changes.

A rolling hash over the last seven bytes decides where a chunk ends, so an edit moves only
the borders near it.  Each chunk gives one character of the signature.  The chunk length aimed
at, the block size, doubles until the signature fits; a second signature at twice the block
size lets texts of somewhat different length be compared.  A fingerprint reads
``block size:signature:signature at twice the block size``.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclog.llm.words import mixed, sha256_hex

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
REACH = 7
SMALLEST_BLOCK = 3
LONGEST = 64
# Two unrelated long signatures almost never share this many characters in a row.
COMMON_RUN = 6


def fingerprint(data: bytes) -> str:
    """Fingerprint of a text's UTF-8 bytes; an empty text has empty signatures."""
    block = SMALLEST_BLOCK
    while block * LONGEST < len(data):
        block *= 2
    if not data:
        return f"{block}::"
    byte = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    rolling = np.zeros(len(data), np.uint32)
    for back in range(min(REACH, len(data))):
        rolling[back:] += byte[: len(data) - back] * np.uint32(pow(2654435761, back + 1, 1 << 32))
    rolling = (mixed(rolling.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    while True:
        signatures = _signature(rolling, block), _signature(rolling, 2 * block)
        if len(signatures[0]) * 2 >= LONGEST or block == SMALLEST_BLOCK:
            return f"{block}:{signatures[0]}:{signatures[1]}"
        block //= 2


def _signature(rolling: np.ndarray, block: int) -> str:
    ends = np.flatnonzero(rolling % np.uint32(block) == block - 1)[: LONGEST - 1]
    starts = np.concatenate([[0], ends + 1])
    starts = starts[starts < len(rolling)]
    chunks = mixed(np.add.reduceat(rolling.astype(np.uint64), starts))
    return ALPHABET[(chunks >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: one minus the edit distance over the longer length, at the block size two fingerprints share.

    0 if the block sizes are more than a factor of two apart, or if the signatures have no
    run of characters in common; 1 for equal fingerprints.
    """
    left, right = F.split(a, ":"), F.split(b, ":")
    block_a, block_b = left[0].cast("long"), right[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        shorter, longer = F.least(F.length(x), F.length(y)), F.greatest(F.length(x), F.length(y))
        run = F.greatest(F.lit(2), F.least(F.lit(COMMON_RUN), F.floor(shorter / 4).cast("int")))
        starts = F.sequence(F.lit(1), F.greatest(F.length(x) - run + 1, F.lit(1)))
        shared = F.exists(starts, lambda i: y.contains(F.substring(x, i, run)))
        return F.when((shorter >= 2) & shared, 1 - F.levenshtein(x, y) / longer).otherwise(F.lit(0.0))

    return (
        F.when(a == b, F.lit(1.0))
        .when(block_a == block_b, F.greatest(alike(left[1], right[1]), alike(left[2], right[2])))
        .when(block_a == 2 * block_b, alike(left[1], right[2]))
        .when(block_b == 2 * block_a, alike(left[2], right[1]))
        .otherwise(F.lit(0.0))
    )


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """(doc_id, text, guest): one partition per range of doc_id, each sorted by descending doc_id.

    The first document of every range is also the last row of the range before it, marked as a
    guest; that of the first range ends the last one.  So every document has its successor
    in its own partition, and the texts move once.
    """
    ids = docs.select("doc_id")
    cuts = ids.na.drop().approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    splits = [float("-inf"), *(sorted({-c for c in cuts}) or [0.0]), float("inf")]
    # A null id goes to the last range.
    rows = docs.withColumn("rank", F.coalesce(-F.col("doc_id").cast("double"), F.lit(float("inf"))))
    rows = Bucketizer(splits=splits, inputCol="rank", outputCol="range").transform(rows).withColumn("range", F.col("range").cast("int"))
    heads = [(r["range"], r["head"]) for r in rows.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy("range").collect()]
    # One row per range.
    hosts = docs.sparkSession.createDataFrame(
        [(here, head, heads[k - 1][0]) for k, (here, head) in enumerate(heads)], "range int, head long, host int")
    is_head = (rows["range"] == hosts["range"]) & rows["doc_id"].eqNullSafe(hosts["head"])
    guests = F.when(F.col("host").isNotNull(), F.array(F.struct(F.col("host").alias("at"), F.lit(True).alias("guest"))))
    own = F.array(F.struct(rows["range"].alias("at"), F.lit(False).alias("guest")))
    placed = rows.join(F.broadcast(hosts), is_head, "left").select(
        "doc_id", "text", F.inline(F.when(guests.isNotNull(), F.concat(own, guests)).otherwise(own)))
    return placed.repartitionById(len(splits) - 1, "at").sortWithinPartitions("guest", F.col("doc_id").desc_nulls_last(), "text").drop("at")


def _edited_fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting = None  # the document whose successor comes next
    for batch in batches:
        rows = []
        for doc_id, text, guest in zip(batch["doc_id"].astype("object"), batch["text"], batch["guest"]):
            own = fingerprint(text.encode())
            if waiting is not None:
                before_id, before, before_own = waiting
                cut = len(before) // 3
                edited = (before[: len(before) - cut] + text[:cut]).encode()
                rows.append((before_id, len(before), sha256_hex(edited), before_own, fingerprint(edited), own))
            waiting = None if guest else (None if pd.isna(doc_id) else int(doc_id), text, own)
        out = pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])
        yield out.astype({"doc_id": "Int64"})


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it and its successor, and say how alike they are.

    ``docs`` needs doc_id and text.  The successor is the next document by descending doc_id
    (null last, equal ids by text; after the last comes the first).  In the edited copy, the
    last third of the text is replaced by the start of the successor.  Null texts count as empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"
    found = in_ranges(rows, ranges).mapInPandas(_edited_fingerprints, schema)
    own = F.col("fingerprint")
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next"))
