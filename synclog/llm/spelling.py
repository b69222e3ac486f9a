"""Group the spelling variants of a corpus's words by blocked products of letter counts.

Two words that differ by one letter inserted, deleted or replaced have letter counts at a squared
distance of at most two.  All distances of two blocks of words come from one matrix product
(a.b is what a squared distance lacks besides the two lengths), and only pairs at two or less
are compared letter by letter.

Words are blocked by length and by how many of their letters fall into each of a few groups of letters.
One edit changes these counts by one at most, so a block meets only itself and a few
neighbours; blocks of many words are cut into parts of bounded size.  A task returns counts and the
best partner of each word, never the pairs.

Letters are Latin-1 letters, so a word has one byte per letter.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclog.session import materialize

# Lower-cases A-Z and turns all that is not A-Z, a-z or U+00C0 to U+00FF into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
# Letter groups of about equal use in European languages; the length covers the letters of none.
GROUPS = (b"eio", b"atn", b"rsl", b"udcm")
WORDS_AT_ONCE = 400_000
BLOCK_WORDS = 4_000
TILED_WORDS_AT_ONCE = 100_000
PAIRS_AT_ONCE = 1_000_000


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of letters in Latin-1, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_FOLD).split() if text else []


def _counted(one_in: int | None, shortest: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                runs = Counter(letter_runs(text))
                if one_in is None:
                    total.update(runs)
                else:
                    # The checksum of document and run goes on from that of the document alone.
                    start = zlib.crc32(f"{doc_id}:".encode())
                    for run, n in runs.items():
                        code = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                        if code % one_in == 0:
                            at = code % len(run)
                            run = run[:at] + run[at + 1 :]
                        total[run] += n
                if len(total) >= WORDS_AT_ONCE:
                    yield table(total)
                    total.clear()
        yield table(total)

    def table(total: Counter) -> pd.DataFrame:
        long = [(w.decode("latin-1"), n) for w, n in total.items() if len(w) >= shortest]
        return pd.DataFrame(long, columns=["word", "n"])

    return count


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3, damage_one_in: int | None = None) -> DataFrame:
    """(word, n): letter runs of all texts of at least ``shortest`` letters that occur ``least`` times or more.

    ``damage_one_in`` first drops one letter from about one in so many pairs of document and run, which
    gives a corpus with known misspellings.  A null id counts as an empty one.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text").filter("text is not null")
    counted = texts.mapInPandas(_counted(damage_one_in, shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one edit; rows of ``b`` have as many letters as those of ``a`` or one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= a.shape[1]


def near_pairs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of words one edit apart; a word is a row of letters, in ``b`` as long as in ``a`` or one longer."""
    letters = np.flatnonzero(np.bincount(a.ravel(), minlength=256) + np.bincount(b.ravel(), minlength=256))
    # Single precision holds the products of such counts exactly.
    kind = np.float32 if b.shape[1] < 4_000 else np.float64
    counts = lambda x: np.stack([(x == c).sum(axis=1, dtype=kind) for c in letters], axis=1)
    counts_a, counts_b = counts(a), counts(b)
    squares_a, squares_b = (counts_a**2).sum(axis=1), (counts_b**2).sum(axis=1)
    for first in range(0, len(a), step := max(1, PAIRS_AT_ONCE // len(b))):
        part = slice(first, first + step)
        apart = (-2 * counts_a[part]) @ counts_b.T
        apart += squares_b
        i, j = np.nonzero(apart <= (2 - squares_a[part])[:, None])
        i += first
        for k in range(0, len(i), most := max(1, 8_000_000 // b.shape[1])):
            x, y = i[k : k + most], j[k : k + most]
            near = one_edit_apart(a[x], b[y])
            yield x[near], y[near]


def _best_first(words: list[bytes], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of letters, the most frequent and then the smallest word first, and that order."""
    letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
    order = np.argsort(letters.view(f"S{letters.shape[1]}")[:, 0], kind="stable")
    order = order[np.argsort(-n[order], kind="stable")]
    return letters[order], order


def _compare(tiles: pd.DataFrame) -> pd.DataFrame:
    """For each word of each tile: how many words of the other side are near, and the best of them."""
    keys = [tiles[c].to_numpy() for c in ("side", "j", "i", "step", "home")]
    order = np.lexsort(keys)
    side, *tile = (k[order] for k in keys)
    words, n = tiles["word"].to_numpy()[order], tiles["n"].to_numpy()[order]
    starts = np.flatnonzero(np.any([np.diff(k, prepend=~k[:1]) != 0 for k in tile], axis=0))
    out = [(np.empty(0, np.int64),) * 3]
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(words)]):
        middle = start + int(np.searchsorted(side[start:end], 1))
        alone = middle == end
        if middle == start or alone and not tiles["alone"].iat[order[start]]:
            continue
        encoded = [w.encode("latin-1") for w in words[start:end]]
        a, a_order = _best_first(encoded[: middle - start], n[start:middle])
        b, b_order = (a, a_order) if alone else _best_first(encoded[middle - start :], n[middle:end])
        for i, j in near_pairs(a, b):
            if len(i):
                a_at, b_at = start + a_order, (start if alone else middle) + b_order
                out.append(_per_word(i, j, a_at, b_at))
                if not alone:
                    out.append(_per_word(j, i, b_at, a_at))
    word, near, form = (np.concatenate(x) for x in zip(*out))
    return pd.DataFrame({"word": words[word], "near": near, "form": words[form], "form_n": n[form]})


def _per_word(i: np.ndarray, j: np.ndarray, i_at: np.ndarray, j_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct i its place, how many partners it has, and the place of the first of them."""
    order = np.lexsort((j, i))
    firsts = np.flatnonzero(np.diff(i[order], prepend=-1))
    return i_at[i[order][firsts]], np.diff(firsts, append=len(i)), j_at[j[order][firsts]]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of the words that have others one edit apart; ``form`` is the most frequent one.

    ``words`` has one row (word, n) per word.  Of equally frequent ones the first in code-point order counts.
    """
    letters_in = lambda group: F.length("word") - F.length(F.translate("word", group.decode("latin-1"), ""))
    cells = words.withColumn("cell", F.array(*[letters_in(g) for g in GROUPS], F.length("word")))
    parts = materialize(cells.groupBy("cell").agg(F.count("*").alias("words"), F.ceil(F.count("*") / BLOCK_WORDS).alias("parts")))
    # The last count is the length.  An edit puts a letter in, or swaps letters of two groups (or within one, which moves nothing).
    size = len(GROUPS)
    unit = lambda k: [int(k == g) for g in range(size)]
    steps = [(*unit(k), 1) for k in range(size + 1)]
    steps += [(*(x - y for x, y in zip(unit(a), unit(b))), 0) for a in range(size + 1) for b in range(a + 1, size + 1)]
    moved = [F.struct(F.lit(k + 1).alias("step"), F.array(*[F.col("cell")[at] + x for at, x in enumerate(s)]).alias("other")) for k, s in enumerate(steps)]
    there = parts.select(F.col("cell").alias("other"), F.col("words").alias("other_words"), F.col("parts").alias("other_parts"))
    meets = parts.select("*", F.inline(F.array(*moved))).join(there, "other")
    # Every cell meets itself in step 0; of two different cells the one that the step starts from is the home of their tiles.
    home = F.xxhash64("cell").alias("home")
    sides = parts.select("cell", home, F.lit(0).alias("step"), F.lit(0).alias("side"), "words", "parts", F.col("parts").alias("other_parts")).unionAll(
        meets.select("cell", home, "step", F.lit(0), "words", "parts", "other_parts")).unionAll(
        meets.select("other", home, "step", F.lit(1), "other_words", "other_parts", "parts"))
    buckets = max(1, (sides.agg(F.sum(F.col("words") * F.col("other_parts"))).first()[0] or 0) // TILED_WORDS_AT_ONCE)
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    placed = cells.join(sides, "cell").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)))
    within = F.col("step") == 0
    first = F.when(within, F.least("part", "other")).when(F.col("side") == 0, F.col("part")).otherwise(F.col("other"))
    second = F.when(within, F.greatest("part", "other")).when(F.col("side") == 0, F.col("other")).otherwise(F.col("part"))
    side = F.when(within, (F.col("part") > F.col("other")).cast("int")).otherwise(F.col("side"))
    tiles = placed.select("word", "n", "home", "step", first.alias("i"), second.alias("j"), side.alias("side"), (within & (F.col("part") == F.col("other"))).alias("alone"))
    bucket = F.pmod(F.xxhash64("home", "step", "i", "j"), F.lit(buckets)).alias("bucket")
    found = tiles.groupBy(bucket).applyInPandas(_compare, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), F.col("form")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n): one row per row of ``words`` (word, n).

    ``form`` is the most frequent word one edit apart if it is at least ``times`` as frequent as the
    word itself, and ``root`` the last one on the way from form to form.  Words without near words are
    their own root.  ``words`` must hold each word once, in letters A-Z, a-z and U+00C0 to U+00FF.
    """
    words = materialize(words.select("word", "n"))
    kept = F.col("form_n") >= times * F.col("n")
    linked = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(kept, F.col("form")).alias("form"), F.when(kept, F.col("form_n")).alias("form_n"))
    linked = materialize(linked)
    # Each round doubles how far every word has come; counts at least double on the way, so few are needed.
    roots = linked.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.filter("moved").isEmpty():
            break
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
