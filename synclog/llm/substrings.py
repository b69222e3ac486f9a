"""Remove passages that an earlier document already has: seed and extend.

Seeds: every run of ``window`` words has an anchor, its smallest run of about half that length
(winnowing), so equal passages choose equal anchors whatever surrounds them.  Documents are joined on
their anchors, and an anchor that only one document has is dropped.

Extension: a shared anchor grows to the left and right into the runs of ``window`` words that chose it.
Grown runs that a smaller document has too are repeats; those that follow each other join into maximal ones.

Texts are handled in slices of bounded size, which send one entry per distinct anchor, and one per
distinct grown run.  The runs of a frequent anchor are spread by all their words and not by the anchor,
so a phrase that a third of all documents share does not gather in one task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclog.llm.words import shingle_hashes, word_hashes, words_of

SLICE_BYTES = 4_000_000
BUCKET_BYTES = 8_000_000
# An anchor of this many documents has its runs spread over all buckets.
FREQUENT_DOCS = 1_000


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of every ``reach`` consecutive values."""
    span = 1
    while 2 * span <= reach:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (reach - span)], values[reach - span :])


def _later_copies(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same window."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    least = np.minimum.reduceat(docs[order], starts)
    later = np.empty(len(docs), bool)
    later[order] = docs[order] > np.repeat(least, np.diff(starts, append=len(docs)))
    return later


def _pack(values: np.ndarray) -> bytes:
    """Neighbouring entries differ little, so differences compress well."""
    return np.diff(values, prepend=values.dtype.type(0)).tobytes()


def _unpack(column: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.cumsum(np.frombuffer(b, kind), dtype=kind) for b in column])


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every run of ``window`` words; the lowest bit is left free for a mark."""
    size = (window + 1) // 2
    return _smallest_in_reach(shingle_hashes(words, size), window - size + 1) & ~np.uint64(1)


def _long_enough(texts: pa.Table, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Id and word hashes of the documents that have a run of ``window`` words."""
    for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
        if doc_id is not None:
            words = word_hashes(words_of(text))
            if len(words) >= window:
                yield doc_id, words


def _by_bucket(bucket: np.ndarray) -> list[np.ndarray]:
    """Places of the entries of each bucket, in order."""
    order = np.argsort(bucket, kind="stable")
    return [part for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(part)]


def _seeds(window: int, buckets: int):
    def seeds(texts: pa.Table) -> pa.Table:
        """Distinct anchors of a slice, each with the number of documents that have it."""
        found = [np.unique(_anchors(words, window)) for _, words in _long_enough(texts, window)]
        anchors, docs = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        bucket = ((anchors >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
        parts = _by_bucket(bucket)
        return pa.table({
            "bucket": pa.array([bucket[p[0]] for p in parts], pa.int64()),
            "slice": pa.array([texts["slice"][0].as_py()] * len(parts), pa.int64()),
            "anchors": pa.array([anchors[p].tobytes() for p in parts], pa.binary()),
            "docs": pa.array([docs[p].astype(np.int32).tobytes() for p in parts], pa.binary()),
        })

    return seeds


def _shared(frequent: int):
    def shared(seeds: pd.DataFrame) -> pd.DataFrame:
        """Tell each slice which of its anchors another document has; the lowest bit marks frequent ones."""
        anchors = np.frombuffer(b"".join(seeds["anchors"]), np.uint64)
        _, which = np.unique(anchors, return_inverse=True)
        docs = np.bincount(which, np.frombuffer(b"".join(seeds["docs"]), np.int32))[which]
        marked = anchors | (docs >= frequent).astype(np.uint64)
        ends = np.cumsum([len(b) // 8 for b in seeds["anchors"]])[:-1]
        answers = [part[n > 1].tobytes() for part, n in zip(np.split(marked, ends), np.split(docs, ends))]
        answers = pd.DataFrame({"slice": seeds["slice"], "anchors": answers})
        return answers[answers["anchors"].str.len() > 0]

    return shared


def _extended(window: int, buckets: int):
    def extended(texts: pa.Table, seeds: pa.Table) -> pa.Table:
        """Grow the shared anchors of a slice into runs of ``window`` words.

        A run that several documents of the slice have is sent on once, for the smallest of them, and
        settled for the others on the spot.
        """
        shared = np.sort(np.frombuffer(b"".join(seeds["anchors"].to_pylist()), np.uint64))
        hashes, keys = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        docs, places = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for doc_id, words in _long_enough(texts, window) if len(shared) else ():
            anchors = _anchors(words, window)
            # A mark makes an anchor larger by one, so the first value that is not smaller is the anchor itself.
            nearest = shared[np.minimum(np.searchsorted(shared, anchors), len(shared) - 1)]
            at = np.flatnonzero(nearest & ~np.uint64(1) == anchors)
            grown = shingle_hashes(words, window)[at]
            hashes.append(grown)
            keys.append(np.where(nearest[at] & np.uint64(1), grown, anchors[at] >> np.uint64(1)))
            docs.append(np.full(len(at), doc_id, np.int64))
            places.append(at.astype(np.int32))
        hashes, keys, docs, places = map(np.concatenate, (hashes, keys, docs, places))
        later = _later_copies(hashes, docs)
        bucket = np.where(later, docs % buckets, (keys % np.uint64(buckets)).astype(np.int64))
        open_parts = [np.flatnonzero(~later)[p] for p in _by_bucket(bucket[~later])]
        settled = [np.flatnonzero(later)[p] for p in _by_bucket(bucket[later])]
        parts = open_parts + settled
        return pa.table({
            "bucket": pa.array([bucket[p[0]] for p in parts], pa.int64()),
            "hashes": pa.array([hashes[p].tobytes() for p in open_parts] + [None] * len(settled), pa.binary()),
            "docs": pa.array([_pack(docs[p]) for p in parts], pa.binary()),
            "places": pa.array([_pack(places[p]) for p in parts], pa.binary()),
        })

    return extended


def _repeats(window: int):
    def repeats(entries: pd.DataFrame) -> pd.DataFrame:
        """Spans of words covered by windows that a smaller document has, merged where they follow each other."""
        docs, places = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        settled = entries["hashes"].isna()
        if settled.any():
            docs.append(_unpack(entries["docs"][settled], np.int64))
            places.append(_unpack(entries["places"][settled], np.int32))
        if not settled.all():
            rest = entries[~settled]
            of, at = _unpack(rest["docs"], np.int64), _unpack(rest["places"], np.int32)
            later = _later_copies(np.frombuffer(b"".join(rest["hashes"]), np.uint64), of)
            docs.append(of[later])
            places.append(at[later])
        docs, places = np.concatenate(docs), np.concatenate(places).astype(np.int64)
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        starts = np.flatnonzero((np.diff(docs, prepend=-1) != 0) | (np.diff(places, prepend=-9) != 1)) if len(docs) else np.empty(0, int)
        ends = np.append(starts[1:], len(docs))[: len(starts)] - 1
        return pd.DataFrame({"doc_id": docs[starts], "span": places[starts] << 32 | (places[ends] + window)})

    return repeats


def _slice(doc_id: Column, slices: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(slices)).alias("slice")


def _repeated_spans(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """(doc_id, span): word spans of ``texts`` (slice, doc_id, text) that a smaller document has, as ``start << 32 | end``."""
    seeds = texts.groupBy("slice").applyInArrow(_seeds(window, buckets), "bucket long, slice long, anchors binary, docs binary")
    shared = seeds.groupBy("bucket").applyInPandas(_shared(FREQUENT_DOCS), "slice long, anchors binary")
    extended = texts.groupBy("slice").cogroup(shared.groupBy("slice")).applyInArrow(
        _extended(window, buckets), "bucket long, hashes binary, docs binary, places binary")
    return extended.groupBy("bucket").applyInPandas(_repeats(window), "doc_id long, span long")


def _without_spans(texts: pa.Table, spans: pa.Table) -> pa.Table:
    covered = {}
    for doc_id, span in zip(spans["doc_id"].to_pylist(), spans["span"].to_pylist()):
        covered.setdefault(doc_id, []).append(span)
    n_words, n_removed, kept_text = [], [], []
    for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
        words = kept = words_of(text)
        if doc_id in covered:
            stay = np.ones(len(words), bool)
            for span in covered[doc_id]:
                stay[span >> 32 : span & 0xFFFFFFFF] = False
            kept = [words[i] for i in np.flatnonzero(stay)]
        n_words.append(len(words))
        n_removed.append(len(words) - len(kept))
        kept_text.append(b" ".join(kept).decode())
    return pa.table({
        "doc_id": texts["doc_id"], "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept_text, pa.string())})


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): one row per row of ``docs`` (doc_id, text).

    A word goes if it lies in a run of ``window`` words that also starts in a document with a
    smaller doc_id; the smallest document keeps it.  Kept words are joined by one space.  Null
    texts have no words; a row with a null id is kept whole and removes nothing from others.
    Rows that share a doc_id are versions of one document: what goes from one goes from all.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices, buckets = size // SLICE_BYTES + 16, size // BUCKET_BYTES + 16
    doc_id = F.col("doc_id").cast("long")
    # Rows without an id are spread by their texts.
    texts = docs.select(_slice(F.coalesce(doc_id, F.xxhash64("text")), slices), doc_id.alias("doc_id"), "text")
    spans = _repeated_spans(texts, window, buckets).select(_slice(F.col("doc_id"), slices), "doc_id", "span")
    return texts.groupBy("slice").cogroup(spans.groupBy("slice")).applyInArrow(
        _without_spans, "doc_id long, n_words long, n_removed long, kept_text string")
