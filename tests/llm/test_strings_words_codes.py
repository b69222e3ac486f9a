"""Repeated byte strings, spelling variants and vector codes against plain versions of the same rules."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from synclog.llm import repeated_bytes, spelling, suffix_arrays, vector_codes


@pytest.mark.parametrize("short", [0, 30_000])
def test_suffix_arrays_equal_sorting(monkeypatch, short):
    monkeypatch.setattr(suffix_arrays, "SHORT", short)
    draw = np.random.default_rng(1)
    for turn in range(400):
        text = np.append(np.tile(draw.integers(1, 2 + turn % 5, draw.integers(0, 40)), 1 + turn % 3), 0).astype(np.uint16)
        order, letters = suffix_arrays.suffix_array(text), text.tolist()
        assert order.tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])
        shared = suffix_arrays.common_prefixes(text, order, len(text), np.array([0]))
        for a, b in zip(order[1:], order[:-1]):
            length = shared[a]
            assert letters[a : a + length] == letters[b : b + length] and letters[a + length : a + length + 1] != letters[b + length : b + length + 1]


def without_repeats(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("anchor_bytes", [4_000_000, 300])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(repeated_bytes, "ANCHOR_BYTES", anchor_bytes)
    draw = random.Random(3)
    some = lambda n: "".join(draw.choices("abcdé \0", k=n))
    passage = some(90)
    texts = [some(30) + passage[draw.randrange(40) :] + some(20) for _ in range(60)]
    texts += [texts[0], texts[1], None, "", "x" * 3_000, "abc" * 100, some(39), passage + passage]
    rows = [(None if i % 9 == 0 else i // 2, t, "extra", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, version int")
    got = Counter(tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in repeated_bytes.remove_repeated_bytes(docs, 40).collect())
    assert got == Counter((r[0], *w) for r, w in zip(rows, without_repeats(texts, 40)))
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4_000, 5])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 8))) for _ in range(250)}
    texts = [" ".join(w for w in words for _ in range(draw.choice([0, 1, 2, 7]))) for _ in range(4)] + [None, "", "ÀB×Straße_x1 " * 3, "q" * 5_000]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in spelling.letter_runs(text):
            run = run.decode("latin-1")
            code = zlib.crc32(f"{i}:{run}".encode())
            counts[run if code % 7 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    cut = lambda w: {w[:k] + w[k + 1 :] for k in range(len(w))}
    near = defaultdict(set)
    for a in n:
        for b in n:
            if a != b and (a in cut(b) or b in cut(a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1):
                near[a].add(b)
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r) for r in spelling.spelling_variants(spelling.word_counts(docs, damage_one_in=7)).collect()}
    assert form and got == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def test_letter_runs_keep_capitals_beyond_z():
    assert [w.decode("latin-1") for w in spelling.letter_runs("ÀBc Straße_x1×y")] == ["Àbc", "straße", "x", "×y"]


def test_vector_codes_equal_plain_k_means(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 8)).astype(np.float32)
    x[50:80] = x[50]
    rows = [(i, v.tolist(), int(i) % 3 or None) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [None] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    coded, codebooks = vector_codes.compress_vectors(table, entries=20, rounds=3)
    got = {r["vec_id"]: r for r in vector_codes.with_label_errors(coded).collect()}
    whole = np.floor(x.astype(float) * 1024).astype(np.int64).reshape(-1, 4, 2)
    books = whole[:20].transpose(1, 0, 2).copy()
    distances = lambda: ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(3):
        own = distances().argmin(axis=2)
        for p in range(4):
            for k in set(own[:, p].tolist()):
                books[p, k] = whole[own[:, p] == k, p].sum(axis=0) // (own[:, p] == k).sum()
    assert (codebooks == books).all() and len(got) == 300
    errors = distances().min(axis=2).sum(axis=1)
    assert [list(got[i]["code"]) for i in range(300)] == distances().argmin(axis=2).tolist()
    assert [got[i]["error"] for i in range(300)] == errors.tolist()
    assert all(got[i]["label_error"] == errors[i % 3 :: 3].sum() for i in range(300))
    empty = vector_codes.compress_vectors(table.filter("vec_id >= 900"))[0]
    assert empty.count() == 0
