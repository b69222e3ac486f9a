"""Compress vectors to a byte per part: codebooks learned by k-means with adaptive distance bounds.

Vectors become integers and are cut into equal parts; every part position has a codebook, and a part
is stored as the number of its nearest entry.  Between rounds each part keeps an upper bound on the
distance to its own entry, the few entries next to it with lower bounds in rising order, and one
outer bound for all others.  When entries move, the bounds move by as much.  A part whose own
entry is certainly nearest costs nothing more; otherwise the entries that the bounds cannot rule
out are compared in whole numbers, all of them only if the outer bound fails too.  The number of
entries kept shrinks to what nearly all parts needed in the round before.

Bounds are stored with the vectors between rounds; only the codebooks, whose size does not depend on
the data, pass through the driver.
"""

import math
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclog.session import checkpoint_dir

NEIGHBOURS, FEWEST_NEIGHBOURS = 16, 2
ROWS_AT_ONCE = 4_096
SENT_LABELS = 100_000
_STATE = "vec_id {vec_id}, label {label}, x binary, own binary, upper binary, near binary, lower binary, used int"


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows."""
    most = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Below 2**53 floating-point products are exact, and much faster.
    kind = np.float64 if 4 * x.shape[1] * most * most < 1 << 53 else np.int64
    a, b = x.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter((x * (1 - 1e-12)).astype(np.float32), np.float32(-np.inf))


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter((x * (1 + 1e-12)).astype(np.float32), np.float32(np.inf))


def nearest(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(own, upper, near, lower) of each row from distances to all entries; of equal ones the first is nearest."""
    keep = min(keep, len(entries) - 1)
    squared = squared_distances(x, entries)
    order = np.argsort(squared, axis=1, kind="stable")[:, : keep + 2]
    distance = np.sqrt(np.take_along_axis(squared, order, axis=1).astype(np.float64))
    outer = distance[:, keep + 1 :] if len(entries) > keep + 1 else np.full((len(x), 1), np.inf)
    return order[:, 0], _up(distance[:, 0]), order[:, 1 : keep + 1], _down(np.concatenate([distance[:, 1 : keep + 1], outer], axis=1))


def follow(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, keep: int, own, upper, near, lower):
    """The same bounds after every entry moved by at most ``moved``, and how many neighbours each row needed."""
    upper = _up(upper + moved[own].astype(np.float64))
    lower = lower.astype(np.float64) - np.concatenate([moved[near], np.full((len(x), 1), moved.max(initial=0))], axis=1)
    # A bound holds for all entries from its place on, so the list can end early.
    lower = _down(np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1])[:, : keep + 1]
    near = near[:, :keep]
    used = np.zeros(len(x), np.int32)
    own = own.copy()
    open_ = np.flatnonzero(upper >= lower[:, 0])
    if len(open_):
        difference = x[open_] - entries[own[open_]]
        upper[open_] = _up(np.sqrt((difference * difference).sum(axis=1).astype(np.float64)))
        open_ = open_[upper[open_] >= lower[open_, 0]]
    used[open_] = (lower[open_] <= upper[open_, None]).sum(axis=1)
    some, all_ = open_[used[open_] <= near.shape[1]], open_[used[open_] > near.shape[1]]
    for need in np.unique(used[some]).tolist():
        rows = some[used[some] == need]
        rivals = np.concatenate([own[rows, None], near[rows, :need]], axis=1)
        difference = x[rows, None, :] - entries[rivals]
        squared = (difference * difference).sum(axis=2)
        order = np.lexsort((rivals, squared), axis=1)
        rivals, distance = np.take_along_axis(rivals, order, axis=1), np.sqrt(np.take_along_axis(squared, order, axis=1).astype(np.float64))
        own[rows], near[rows, :need] = rivals[:, 0], rivals[:, 1:]
        upper[rows], lower[rows, :need] = _up(distance[:, 0]), np.minimum(_down(distance[:, 1:]), lower[rows, need, None])
    if len(all_):
        own[all_], upper[all_], near[all_], lower[all_] = nearest(x[all_], entries, near.shape[1])
    return own, upper, near, lower, used


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[first : first + ROWS_AT_ONCE]


def _array(column: pd.Series, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), *shape)


def _blobs(values: np.ndarray) -> list[bytes]:
    return [v.tobytes() for v in values]


def _state_rows(batch: pd.DataFrame, x: np.ndarray, parts: list[tuple]) -> pd.DataFrame:
    own, upper, near, lower, used = (np.stack(v, axis=1) for v in zip(*parts))
    return pd.DataFrame({
        "vec_id": batch["vec_id"].array, "label": batch["label"].array, "x": _blobs(x), "own": _blobs(own.astype(np.uint8)), "upper": _blobs(upper.astype(np.float32)),
        "near": _blobs(near.astype(np.uint8)), "lower": _blobs(lower.astype(np.float32)), "used": used.max(axis=1)})


def _first_round(codebooks: np.ndarray, scale: int, limit: int):
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            x = np.zeros((len(batch), parts * width))
            for row, vector in zip(x, batch["embedding"]):
                row[: len(vector)] = vector
            x = np.clip(np.floor(x * scale), -limit, limit).astype(np.int32).reshape(len(x), parts, width)
            found = [nearest(x[:, p].astype(np.int64), codebooks[p], NEIGHBOURS) for p in range(parts)]
            yield _state_rows(batch, x, [(*f, np.zeros(len(x), np.int32)) for f in found])

    return assign


def _next_round(codebooks: np.ndarray, moved: np.ndarray, keep: int):
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            x = _array(batch["x"], np.int32, parts, width)
            own, near = _array(batch["own"], np.uint8, parts).astype(np.int64), _array(batch["near"], np.uint8, parts, -1).astype(np.int64)
            upper, lower = _array(batch["upper"], np.float32, parts), _array(batch["lower"], np.float32, parts, -1)
            found = [follow(x[:, p].astype(np.int64), codebooks[p], moved[p], keep, own[:, p], upper[:, p], near[:, p], lower[:, p]) for p in range(parts)]
            yield _state_rows(batch, x, found)

    return assign


def _entry_sums(parts: int, entries: int, width: int):
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in _slices(batches):
            x, own = _array(batch["x"], np.int32, parts, width), _array(batch["own"], np.uint8, parts)
            for p in range(parts):
                count[p] += np.bincount(own[:, p], minlength=entries)
                for k in range(width):
                    total[p, :, k] += np.bincount(own[:, p], x[:, p, k], entries).astype(np.int64)
        part, entry = np.nonzero(count)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})

    return sums


def _errors(codebooks: np.ndarray):
    parts, _, width = codebooks.shape

    def errors(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for xs, owns in batches:
            own = _array(owns, np.uint8, parts)
            difference = _array(xs, np.int32, parts, width).astype(np.int64)
            for p in range(parts):
                difference[:, p] -= codebooks[p, own[:, p]]
            yield pd.Series((difference * difference).sum(axis=(1, 2)))

    return errors


def compress_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The rows (vec_id, label, code, error) of ``table`` (vec_id, embedding, label), and the codebooks.

    ``code`` has a byte per part, the number of its nearest entry; ``error`` is the squared distance to the
    entries in units of 1 / ``scale``.  Codebooks are an array by part, entry and component.  They start as the
    vectors of the smallest ids; of several vectors with one id the smallest counts.  Rows whose vector is null
    or holds a null or a non-finite number are left out.  Shorter vectors count as ending in zeros.  Components
    are held within a limit that keeps sums of squares in 64 bits (131,072 for up to 64 components).
    """
    spark = table.sparkSession
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = table.select("vec_id", "label", "embedding").filter(F.coalesce(finite, F.lit(False)))
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-length // parts))
    limit = math.isqrt((1 << 62) // (parts * width)) // 2
    ids = [r[0] for r in rows.select("vec_id").na.drop().distinct().orderBy("vec_id").limit(entries).collect()]
    first = rows.filter(F.col("vec_id") <= ids[-1]).groupBy("vec_id").agg(F.min("embedding").alias("v")).orderBy("vec_id").collect() if ids else []
    codebooks = np.zeros((max(1, len(first)), parts * width))
    for entry, row in zip(codebooks, first):
        entry[: len(row["v"])] = row["v"]
    codebooks = np.clip(np.floor(codebooks * scale), -limit, limit).astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    folder = os.path.join(checkpoint_dir(spark), f"vector-codes-{uuid.uuid4().hex}")
    schema = _STATE.format(**{k: t for k, t in rows.dtypes if k != "embedding"})
    state = rows.mapInPandas(_first_round(codebooks, scale, limit), schema)
    keep = NEIGHBOURS
    for turn in range(rounds + 1):
        path = os.path.join(folder, f"round-{turn}")
        state.write.parquet(path)
        state = spark.read.parquet(path)
        if turn == rounds:
            break
        sums = state.select("x", "own").mapInPandas(_entry_sums(parts, codebooks.shape[1], width), "part int, entry int, n long, total array<long>")
        sums = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total"))
        fresh = codebooks.copy()
        for row in sums.collect():
            fresh[row["part"], row["entry"]] = np.array(row["total"]) // row["n"]
        moved = np.sqrt(((fresh - codebooks) ** 2).sum(axis=2).astype(np.float64))
        if turn:  # what 99 % of the vectors needed will do
            needed = state.agg(F.percentile_approx("used", 0.99)).first()[0] or 0
            keep = min(keep, max(FEWEST_NEIGHBOURS, needed))
        codebooks = fresh
        state = state.mapInPandas(_next_round(codebooks, moved, keep), schema)
    error = F.pandas_udf(_errors(codebooks), "long")
    return state.select("vec_id", "label", F.col("own").alias("code"), error("x", "own").alias("error")), codebooks


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``: the sum of ``error`` over all rows of the same label; null labels count as one."""
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    # One label may hold most rows; these stay in place unless there are very many labels.
    if totals.count() <= SENT_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")
