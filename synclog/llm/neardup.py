"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, connected components.

A document's set holds its distinct runs of five words, A-Z in lower case.  Documents are
linked when the Jaccard similarity of their sets reaches the threshold.

1. Documents with the same word sequence form a class; one member stands for all.
2. Each set gets the minima of many universal hash functions, cut into bands.  Two sets that
   are 80 % alike miss each other in all bands once in 30,000 times, at 85 % once in 20 million.
3. Classes that agree in a band are gathered into groups (connected components of the
   agreement), so every set is sent to its group once and not once per band.
4. Within a group, links are confirmed on the full sets.  A large group is cut into blocks of
   bounded size and every pair of blocks is a task of its own.  A task returns the components of
   its links and never the links themselves, whose number can grow with the square of the group.
5. The components of those answers are the result.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclog.llm.components import connected_components
from synclog.llm.words import shingle_hashes, word_hashes, words_of
from synclog.session import materialize

SHINGLE = 5
BANDS, ROWS = 44, 7
BLOCK_SHINGLES = 400_000
BLOCK_DOCS = 4_000
_UPPER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text: str | None, size: int = SHINGLE) -> tuple[np.ndarray, int]:
    """Sorted distinct shingle hashes of a text, and a hash of its whole word sequence (0 without words).

    A text with fewer words than a shingle has its whole sequence as the only member.
    """
    hashes = word_hashes(words_of(text.translate(_UPPER) if text else None))
    if not len(hashes):
        return np.empty(0, np.uint64), 0
    shingles = np.unique(shingle_hashes(hashes, min(size, len(hashes))))
    places = np.arange(1, 2 * len(hashes), 2, dtype=np.uint64)
    return shingles, int((shingle_hashes(hashes, 1) * places).sum(dtype=np.uint64).view(np.int64)) or 1


def _hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20240229)
    return random.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 1 << 32, count, np.uint32)


def band_hashes(shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One hash per band over the minima of ``rows`` multiply-add hash functions each."""
    factor, offset = _hash_functions(bands * rows)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(short), 1024):
        part = short[first : first + 1024]
        np.minimum(least, (factor[:, None] * part[None, :] + offset[:, None]).min(axis=1), out=least)
    parts = least.astype(np.uint64).reshape(bands, rows)
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        total = total * np.uint64(0x9E3779B97F4A7C15) + parts[:, k]
    return total.view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row_id, text in zip(batch["id"], batch["text"]):
            shingles, sequence = shingle_set(text)
            rows.append((row_id, len(shingles), sequence, band_hashes(shingles) if len(shingles) else None))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "sequence", "bands"])


def _components_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it can reach through links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    members, which = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    label = np.arange(len(sets))
    mark = np.zeros(len(members), np.int64)
    left = np.ones(len(sets), bool)
    rest, rest_which, rest_starts = np.arange(len(sets)), which, starts
    for root in range(len(sets)):
        if not left[root]:
            continue
        left[root] = False
        reached = [root]
        while reached:
            now = reached.pop()
            if left.sum() < len(rest) // 2:  # drop what has been placed from the arrays to compare with
                rest = np.flatnonzero(left)
                if not len(rest):
                    break
                rest_which = np.concatenate([which[starts[i] : starts[i] + sizes[i]] for i in rest])
                rest_starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            own = which[starts[now] : starts[now] + sizes[now]]
            mark[own] = 1
            shared = np.add.reduceat(mark[rest_which], rest_starts)
            mark[own] = 0
            linked = rest[100 * shared >= percent * (sizes[rest] + sizes[now] - shared)]
            linked = linked[left[linked]]
            left[linked] = False
            label[linked] = root
            reached.extend(linked.tolist())
    return label


def _confirm(percent: int):
    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        return pd.DataFrame({"a": group["id"], "b": group["id"].to_numpy()[_components_within(sets, percent)]})

    return confirm


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t)[0].tobytes() for t in batch["text"]]
        yield batch.drop(columns="text").assign(shingles=sets)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): one row per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached through links, ``kept`` whether
    that is the document itself.  Texts without words link with nothing.  Rows with the same
    doc_id are one node; a row with a null id gets a null component and is kept.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    signed = materialize(texts.mapInPandas(_signatures, "id long, n_shingles long, sequence long, bands array<long>"))
    full = signed.filter("n_shingles > 0 and id is not null")
    classes = materialize(full.groupBy("sequence", "n_shingles").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")))
    # Classes that share a band meet at the smallest of them.
    banded = classes.select("first", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first").alias("least"), F.count("*").alias("n")).filter("n > 1")
    meets = banded.join(shared, "band").filter("first > least").select("first", "least").distinct()
    groups = materialize(connected_components(meets))
    sizes = groups.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node").groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)).alias("blocks"))
    member = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    member = member.select(F.col("node").alias("id"), "component", "block", "blocks")
    sets = texts.join(member, "id").mapInPandas(_full_sets, "id long, component long, block long, blocks long, shingles binary")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    tiles = sets.select("id", "shingles", "component", "block", others)
    tiles = tiles.select("id", "shingles", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    links = tiles.groupBy("component", "i", "j").applyInPandas(_confirm(percent), "a long, b long")
    found = connected_components(links)
    # From class to component, then from document to class.
    placed = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "sequence", "n_shingles", F.coalesce("component", "first").alias("reached"))
    out = signed.join(placed, ["sequence", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("reached", "id"))
    return out.select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
