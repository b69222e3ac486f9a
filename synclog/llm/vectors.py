"""Near-duplicate vectors: tiled comparison in PCA order with early stopping.

Unit vectors are rotated so that leading coordinates carry most of their length.  A tile
multiplies the leading coordinates first; what the rest can add is at most the product of
the two suffix norms, and a pair is dropped as soon as it cannot reach the threshold.
Pairs that remain are settled on the stored vectors in double precision.  The rotation only
decides how soon pairs are dropped, so it is fitted on a bounded sample.

Vectors that reach the threshold are also close in the first coordinate, so they lie in the
same slab of it or in neighbouring ones.  Slabs are cut into blocks of bounded size, and a
task compares two blocks.  It returns counts and components, never the links themselves.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclog.llm.components import connected_components
from synclog.session import materialize

SAMPLE_ROWS = 10_000
BLOCK = 2_000
LEADING = (8, 24)
PAIRS_AT_ONCE = 200_000


def fit_rotation(vectors: list[list[float]]) -> dict[int, np.ndarray]:
    """For each vector length in the sample, the orthonormal basis by falling variance."""
    found = {}
    for length in {len(v) for v in vectors}:
        x = np.array([v for v in vectors if len(v) == length], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        found[length] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return found


def linked_pairs(a: np.ndarray, b: np.ndarray, rotation: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (into a, into b) whose cosine reaches the threshold, a bounded number of pairs at a time."""
    a_norm, b_norm = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    a_turned, b_turned = (a / a_norm[:, None]) @ rotation, (b / b_norm[:, None]) @ rotation
    rest = lambda x, k: np.sqrt(np.maximum(0, (x[:, k:] ** 2).sum(axis=1)))
    reachable = threshold - 1e-9
    for first in range(0, len(a), step := max(1, PAIRS_AT_ONCE // len(b))):
        part = a_turned[first : first + step]
        k = LEADING[0]
        sums = part[:, :k] @ b_turned[:, :k].T
        i, j = np.nonzero(sums + np.outer(rest(part, k), rest(b_turned, k)) >= reachable)
        more = sums[i, j] + np.einsum("pk,pk->p", part[i, k : LEADING[1]], b_turned[j, k : LEADING[1]])
        open_pairs = more + rest(part, LEADING[1])[i] * rest(b_turned, LEADING[1])[j] >= reachable
        i, j = i[open_pairs] + first, j[open_pairs]
        close = np.einsum("pk,pk->p", a[i], b[j]) / (a_norm[i] * b_norm[j]) >= threshold
        yield i[close], j[close]


def _compare(rotations: dict[int, np.ndarray], threshold: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        """For each vector of a tile: links to vectors across the tile, and the smallest one it reaches in it."""
        tile = tile.sort_values("id", ignore_index=True)
        x = np.array(tile["embedding"].tolist(), float)
        ids, members, side = tile["id"].to_numpy(), tile["members"].to_numpy(), tile["side"].to_numpy()
        same = (side == 0).all()
        left, right = np.flatnonzero(side == 0), np.arange(len(x)) if same else np.flatnonzero(side == 1)
        links, label = np.zeros(len(x), np.int64), np.arange(len(x))
        if len(left) and len(right):
            rotation = rotations.get(x.shape[1], np.eye(x.shape[1]))
            for i, j in linked_pairs(x[left], x[right], rotation, threshold):
                i, j = left[i], right[j]
                i, j = i[i != j], j[i != j]
                links += np.bincount(i, members[j], len(x)).astype(np.int64)
                if not same:
                    links += np.bincount(j, members[i], len(x)).astype(np.int64)
                for near in np.split(np.arange(len(i)), np.flatnonzero(np.diff(i)) + 1):
                    if len(near):
                        roots = np.unique(np.append(label[j[near]], label[i[near[0]]]))
                        if len(roots) > 1:
                            label[np.isin(label, roots)] = roots[0]
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "reached": ids[label[found]]})

    return compare


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept): one row per row of ``table`` (vec_id, embedding, label).

    Only vectors with equal labels are compared.  A null label, and a vector that is null, zero
    or holds a null or a non-finite number, link with nothing, as do vectors of different
    length.  Equal vectors are compared once and counted as often as they have ids.
    """
    rows = table.select(F.col("vec_id").alias("id"), "label", "embedding")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    key = ["label", "embedding"]
    classes = rows.filter(usable).groupBy(*key).agg(F.min("id").alias("id"), F.count_distinct("id").alias("members"))
    classes = materialize(classes)
    share = min(1.0, SAMPLE_ROWS / max(1, classes.count()))
    sample = classes.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("embedding").collect()
    rotations = fit_rotation([r["embedding"] for r in sample])
    width = np.sqrt(2 - 2 * threshold) + 1e-6

    def slabs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = [rotations[len(v)][:, 0] @ v / np.linalg.norm(v) if len(v) in rotations else v[0] / np.linalg.norm(v)
                     for v in (np.asarray(e, float) for e in batch["embedding"])]
            yield batch.assign(slab=np.floor(np.array(first) / width).astype(np.int64))

    fields = f"label {dict(table.dtypes)['label']}, embedding {dict(table.dtypes)['embedding']}, id long, members long, slab long"
    placed = classes.mapInPandas(slabs, fields).withColumn("length", F.size("embedding"))
    place = ["label", "length"]
    blocks = placed.groupBy(*place, "slab").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    around = blocks.groupBy(*place).agg(F.map_from_entries(F.collect_list(F.struct("slab", "blocks"))).alias("blocks"))
    placed = placed.join(around, place)
    count = lambda slab: F.coalesce(F.element_at("blocks", slab), F.lit(0).cast("long"))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<long>"))
    here = F.col("slab")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), count(here)))
    # (slab and block of side 0, distance to the slab of side 1, its block, own side)
    tile = lambda slab, i, step, j, side: F.struct(slab.alias("s"), i.alias("i"), F.lit(step).alias("step"), j.alias("j"), side.cast("int").alias("side"))
    own = F.transform(upto(count(here)), lambda o: tile(here, F.least("block", o), 0, F.greatest("block", o), F.col("block") > o))
    after = F.transform(upto(count(here + 1)), lambda o: tile(here, F.col("block"), 1, o, F.lit(0)))
    before = F.transform(upto(count(here - 1)), lambda o: tile(here - 1, o, 1, F.col("block"), F.lit(1)))
    tiles = placed.select("id", "members", "embedding", *place, F.inline(F.concat(own, after, before)))
    found = materialize(tiles.groupBy(*place, "s", "i", "step", "j").applyInPandas(_compare(rotations, threshold), "id long, links long, reached long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select("id", "reached"))
    settled = classes.join(counts, "id", "left").join(reached, F.col("id") == F.col("node"), "left").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = rows.withColumn("usable", usable).join(settled.withColumn("usable", F.lit(True)), ["usable", *key], "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
