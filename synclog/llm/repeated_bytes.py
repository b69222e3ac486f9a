"""Remove long byte strings that occur more than once, found with suffix arrays of text shards.

Equal strings have to meet in one shard.  Every string of ``window`` bytes is therefore anchored at
the shorter run inside it whose hash is smallest, and neighbouring strings with one anchor travel as
one piece of text.  A piece whose anchor occurs nowhere else holds no repeat and stays at home.  The
others go to the shard of their anchor, where a suffix array over the distinct pieces and the
common prefixes of its neighbours show which strings occur twice; pieces that are equal as a whole
are merged first, and their count shows the same.

One passage may be in a third of all documents.  Tasks merge equal pieces before they are shuffled,
so it costs one piece per task.  Where one anchor has very many different pieces, as at the end
of a common passage, these are cut again at longer anchors, which fewer of them share.
"""

import gc
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synclog.llm.suffix_arrays import common_prefixes, suffix_array
from synclog.llm.words import mixed
from synclog.session import checkpoint_dir

ANCHORS_AT_ONCE = 500_000
PIECE_BYTES_AT_ONCE = 32_000_000
SHARD_TEXT_BYTES, SHARDS_AT_ONCE = 1_000_000, 10
# Pieces of one anchor are cut again beyond this size.
ANCHOR_BYTES = 4_000_000
ARRAY_BYTES = 500_000
_FACTOR = 0x9E3779B97F4A7C15
_PIECES = "anchor long, salt int, id long, version long, start int, end int, piece binary, copies int"


def run_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` bytes, joined from runs of doubling length."""
    power = lambda n: np.uint64(pow(_FACTOR, n, 1 << 64))
    doubled, span = mixed(text.astype(np.uint64) + np.uint64(1)), 1
    total, covered = None, 0
    while True:
        if size & span:
            total = doubled if total is None else total[: len(doubled) - covered] * power(span) + doubled[covered:]
            covered += span
        if 2 * span > size:
            return mixed(total[: len(text) - size + 1])
        doubled, span = doubled[:-span] * power(span) + doubled[span:], 2 * span


def cut_pieces(text: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, anchor hashes) of the pieces of a text; each string of ``window`` bytes lies in exactly one."""
    if len(text) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, reach, span = run_hashes(text, anchor), window - anchor + 1, 1
    # With its place in the low half, the first of equal runs wins and every piece has one place of its anchor.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: len(least) - (reach - span)], least[reach - span :])
    firsts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    anchors = hashes[(least[firsts] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return firsts, np.append(firsts[1:], len(least)) + window - 1, anchors.view(np.int64)


def _anchors(window: int, anchor: int):
    def settle(found: list) -> pd.DataFrame:
        sizes = [len(f[2]) for f in found]
        hashes = np.concatenate([f[4] for f in found])
        order = np.argsort(hashes, kind="stable")
        firsts = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        times = np.diff(firsts, append=len(order))
        # The first one of an anchor looks for others elsewhere; the rest are known to be repeated and go apart.
        copies, salt = np.empty(len(order), np.int32), np.empty(len(order), np.int32)
        copies[order] = np.repeat(np.minimum(times, 2), times)
        salt[order] = np.arange(len(order)) - np.repeat(firsts, times)
        return pd.DataFrame({
            "anchor": hashes, "salt": salt, "copies": copies, "id": np.repeat(np.array([f[0] for f in found], np.int64), sizes),
            "version": np.repeat(np.array([f[1] for f in found], np.int64), sizes),
            "span": np.concatenate([f[2] for f in found]) << 32 | np.concatenate([f[3] for f in found])})

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for batch in batches:
            for row_id, version, text in zip(batch["id"], batch["version"], batch["text"]):
                pieces = cut_pieces(np.frombuffer(text.encode(), np.uint8), window, anchor)
                if len(pieces[0]):
                    found.append((row_id, version, *pieces))
                    size += len(pieces[0])
                if size >= ANCHORS_AT_ONCE:
                    yield settle(found)
                    found, size = [], 0
        if found:
            yield settle(found)

    return anchors


def _merged(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """Pieces as rows, equal ones only once: the others are known to be repeated and leave their text behind."""
    columns = [c.split()[0] for c in _PIECES.split(", ")]

    out, first, size = [], {}, 0
    for anchor, row_id, version, start, end, piece, copies in rows:
        at = first.setdefault(piece, len(out))
        if at < len(out):
            out[at][7] = 2
            out.append([anchor, len(out), row_id, version, start, end, None, 2])
        else:
            out.append([anchor, 0, row_id, version, start, end, piece, copies])
            size += len(piece)
        if size >= PIECE_BYTES_AT_ONCE or len(out) >= ANCHORS_AT_ONCE:
            yield pd.DataFrame(out, columns=columns)
            out, first, size = [], {}, 0
    if out:
        yield pd.DataFrame(out, columns=columns)


def _texts_of_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for row_id, version, text, spans, anchors in zip(*(batch[c] for c in ("id", "version", "text", "spans", "anchors"))):
                data = text.encode()
                for span, anchor in zip(spans.tolist(), anchors.tolist()):
                    start, end = span >> 32, span & 0xFFFFFFFF
                    yield anchor, row_id, version, start, end, data[start:end], 1

    return _merged(rows())


def _cut_again(window: int, anchor: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for row_id, version, start, piece, copies in zip(*(batch[c] for c in ("id", "version", "start", "piece", "copies"))):
                    for first, end, key in zip(*(x.tolist() for x in cut_pieces(np.frombuffer(piece, np.uint8), window, anchor))):
                        yield key, row_id, version, start + first, start + end, piece[first:end], copies

        return _merged(rows())

    return cut


def repeated_starts(pieces: list[bytes], window: int) -> list[np.ndarray]:
    """For each piece the places where a string of ``window`` bytes starts that also starts elsewhere in the pieces.

    Bytes count from 2: 0 ends the text, and 1, which no string of interest holds, ends a piece.
    """
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1) - 1
    text = np.ones(ends[-1] + 2, np.uint16)
    inside = np.ones(len(text), bool)
    inside[ends], inside[-1], text[-1] = False, False, 0
    text[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint16) + 2
    order = suffix_array(text)
    shared = common_prefixes(text, order, int(sizes.max()), ends - sizes) >= window
    # A neighbour on either side in the suffix array will do.
    found = shared.copy()
    found[order[:-1]] |= shared[order[1:]]
    return [np.flatnonzero(found[end - size : end - window + 1]) for size, end in zip(sizes.tolist(), ends.tolist())]


def _shard(window: int):
    def repeats(shard: pd.DataFrame) -> pd.DataFrame:
        """Byte spans, in place in their documents, that are covered by repeated strings."""
        copies = shard.groupby("piece", sort=False)["copies"].agg(["sum", "size"])
        whole = dict(zip(copies.index, copies["sum"] > 1))
        distinct = shard.drop_duplicates("piece").sort_values("anchor", kind="stable")
        distinct = distinct[distinct.duplicated("anchor", keep=False)]
        spans: dict[bytes, list[tuple[int, int]]] = {p: [(0, len(p))] for p, repeated in whole.items() if repeated}
        array, size, last = [], 0, None

        def settle() -> None:
            for piece, starts in zip(array, repeated_starts(array, window)):
                if len(starts) and not whole[piece]:
                    breaks = np.flatnonzero(np.diff(starts) > 1)
                    firsts, lasts = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
                    spans[piece] = list(zip(firsts.tolist(), (lasts + window).tolist()))

        for anchor, piece in zip(distinct["anchor"], distinct["piece"]):
            if size >= ARRAY_BYTES and anchor != last:
                settle()
                array, size = [], 0
            array.append(piece)
            size, last = size + len(piece), anchor
        if array:
            settle()
        rows = [
            (row_id, version, start + a << 32 | start + b)
            for row_id, version, start, piece in zip(shard["id"], shard["version"], shard["start"].tolist(), shard["piece"])
            for a, b in spans.get(piece, ())
        ]
        return pd.DataFrame(rows, columns=["id", "version", "span"])

    return repeats


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows below the shared checkpoint folder, compressed and by column, and read them again."""
    spark = rows.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let go of shuffles that no live DataFrame needs.

    Spark deletes their files once the driver has collected the objects that stand for them, which on
    its own it might do only after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _shared_pieces(texts: DataFrame, window: int) -> DataFrame:
    """The pieces whose anchor occurs more than once, as ``_merged`` gives them."""
    anchors = texts.mapInPandas(_anchors(window, window // 4), "anchor long, salt int, copies int, id long, version long, span long")
    shared = anchors.withColumn("n", F.sum("copies").over(Window.partitionBy("anchor", "salt"))).filter("n > 1")
    of_text = shared.groupBy("id", "version").agg(F.collect_set(F.struct("span", "anchor")).alias("found"))
    located = texts.join(of_text, ["id", "version"]).select("id", "version", "text", F.col("found.span").alias("spans"), F.col("found.anchor").alias("anchors"))
    return located.mapInPandas(_texts_of_pieces, _PIECES)


def _cut_where_large(pieces: DataFrame, window: int, anchor: int) -> DataFrame | None:
    """The pieces, those of anchors with much text cut again at longer anchors; None if there are no such anchors."""
    sizes = pieces.filter("piece is not null").groupBy(F.col("anchor").alias("of")).agg(F.sum(F.octet_length("piece")).alias("size"))
    large = sizes.filter(F.col("size") > ANCHOR_BYTES).select("of")
    count = large.count()
    if not count:
        return None
    large = F.broadcast(large) if count <= 100_000 else large
    again = pieces.filter("piece is not null").join(large, F.col("anchor") == F.col("of"), "left_semi")
    rest = pieces.join(large, (F.col("anchor") == F.col("of")) & F.col("piece").isNotNull(), "left_anti")
    return rest.unionByName(again.select(*pieces.columns).mapInPandas(_cut_again(window, anchor), _PIECES))


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """(id, version, spans): byte spans of each text covered by repeated strings, as ``start << 32 | end``.

    ``texts`` has a non-null id, the text and its hash ``version``.
    """
    pieces = stored(_shared_pieces(texts, window), "pieces")
    release_shuffles(texts.sparkSession)
    for anchor in (window - window // 25, window):
        again = _cut_where_large(pieces, window, anchor)
        if again is None:
            break
        pieces = stored(again, "pieces")
    known = pieces.filter("piece is null").select("id", "version", (F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")).alias("span"))
    shards = max(1, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_TEXT_BYTES)
    placed = pieces.filter("piece is not null").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    # Work on a shard grows faster than its bytes suggest, so tasks are dealt by number.
    placed = placed.repartition(-(-shards // SHARDS_AT_ONCE), "shard")
    found = placed.groupBy("shard").applyInPandas(_shard(window), "id long, version long, span long")
    return stored(known.unionByName(found).groupBy("id", "version").agg(F.collect_set("span").alias("spans")), "spans")


def _without_spans(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spans in batches:
        rows = []
        for text, covered in zip(texts, spans):
            data = text.encode() if text else b""
            merged = []
            for span in sorted(covered.tolist()) if covered is not None else ():
                start, end = span >> 32, span & 0xFFFFFFFF
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *(x for pair in merged for x in pair), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(merged), kept))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): one row per row of ``docs`` (doc_id, text).

    Every byte of a text in UTF-8 goes if it lies in a string of ``window`` bytes that also starts
    anywhere else, in the same text or another; no copy stays.  ``n_spans`` counts the gaps this
    leaves, ``kept`` joins what remains and may break a character.  Null texts have no bytes.  A
    repeated row is a copy like any other, whatever its id; null ids are allowed.
    """
    # Equal texts have equal spans, so the id only keeps apart texts whose hashes agree by chance.
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), "text", F.xxhash64("text").alias("version"))
    spans = repeated_spans(texts.drop("doc_id").filter(F.octet_length("text") >= window), window)
    release_shuffles(docs.sparkSession)
    without_spans = F.pandas_udf(_without_spans, "n_bytes long, n_removed long, n_spans long, kept binary")
    with_spans = texts.join(spans, ["id", "version"], "left")
    return with_spans.select("doc_id", without_spans("text", "spans").alias("kept")).select("doc_id", "kept.*")
