"""Find credentials: fixed patterns, and a small character network for what they miss.

The patterns find assignments of secrets, access keys and long hexadecimal strings.  Every other
long run of key-like characters, and what a pattern leaves of one, is a candidate; a convolutional
network reads its characters and those around it in overlapping windows, and the most suspicious
window counts.  It is trained on labelled findings, against the other candidates: what the patterns
found, and random keys of several alphabets put in the place of harmless runs.  Each counts once as it
stands and once with its surroundings blanked out, so that the value itself must convince.  Scores are
calibrated on findings kept from training, and the threshold recalls at least the wanted share of every
kind of key, whatever precision that leaves; the network reports it.
"""

import random
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
LEAST_RUN = 16
KEYWORDS = ("passw", "secret", "token", "api")

# Characters read on both sides of a run, those in one window, and from one window to the next.
AROUND, WIDTH, STRIDE = 16, 64, 16
# For training, a longer run is cut into pieces of this size.
LEARNED_RUN = 1_000
FILTERS, REACH = 16, 5
TEXTS_AT_ONCE = 250
# Character classes that the network sees; the last one is everything else, 0 is outside the text.
# Rare letters tell random keys from words.
CLASSES = (string.digits, "ae", "bcdf", "iou", "ghlmnprstvwy", "jkqxz", "AE", "BCDF", "IOU", "GHLMNPRSTVWY", "JKQXZ", "\"'`", "=:", "+/", "_-.", " \t\r\n")
KEY_ALPHABETS = (
    string.ascii_letters + string.digits, string.ascii_letters, string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits, "0123456789abcdef", string.ascii_letters + string.digits + "+/")
_CLASS_OF = np.full(256, len(CLASSES) + 1, np.int8)
for _k, _members in enumerate(CLASSES):
    _CLASS_OF[[ord(c) for c in _members]] = _k + 1

Span = tuple[int, int, int]  # start, end, place of the kind in KINDS


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        # An assignment with a short value still uses up its characters.
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long key-like runs without what the ``known`` spans (by start) take of them."""
    found, at, used = [], 0, 0  # ``used`` is the furthest end of the spans before ``at``
    for run in CANDIDATE.finditer(text):
        start, end = run.span()
        while at < len(known) and known[at][0] < end:
            if known[at][0] - max(start, used) >= LEAST_RUN:
                found.append((max(start, used), known[at][0]))
            used = max(used, known[at][1])
            at += 1
        if end - max(start, used) >= LEAST_RUN:
            found.append((max(start, used), end))
    return found


def strip(text: str, start: int, end: int, alone: bool = False) -> np.ndarray:
    """Character classes of a run and what surrounds it, as long as its windows reach; ``alone`` blanks the surroundings."""
    first, more = start - AROUND, max(0, end - start + 2 * AROUND - WIDTH)
    out = np.zeros(WIDTH + -(-more // STRIDE) * STRIDE, np.int8)
    part = text[max(0, first) : first + len(out)]
    codes = np.frombuffer(part.encode("latin-1", "replace"), np.uint8)
    out[max(0, -first) : max(0, -first) + len(codes)] = _CLASS_OF[codes]
    if alone:
        out[:AROUND] = 0
        out[AROUND + end - start :] = 0
    return out


def window_starts(strips: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each window starts in the joined strips, and how many windows each strip has."""
    sizes = np.array([len(s) for s in strips])
    counts = (sizes - WIDTH) // STRIDE + 1
    skipped = np.cumsum(sizes) - sizes - STRIDE * (np.cumsum(counts) - counts)
    return np.repeat(skipped, counts) + STRIDE * np.arange(counts.sum()), counts


@dataclass
class SecretNetwork:
    """One convolution, maximum and mean over the window, and a logistic output."""

    filters: np.ndarray  # REACH x classes x FILTERS
    output: np.ndarray  # 2 * FILTERS + 1
    scale: np.ndarray  # calibration: slope and offset of the log odds
    threshold: float
    precision: float = float("nan")  # among findings kept from training, at the threshold

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = WIDTH - REACH + 1
        active = np.maximum(0, sum(self.filters[k][windows[:, k : k + places]] for k in range(REACH)))
        return active, np.concatenate([active.max(axis=1), active.mean(axis=1), np.ones((len(windows), 1))], axis=1)

    def log_odds(self, windows: np.ndarray) -> np.ndarray:
        return self._pooled(windows)[1] @ self.output

    def highest_odds(self, strips: list[np.ndarray]) -> np.ndarray:
        """Log odds of each strip's most suspicious window."""
        joined, (starts, counts) = np.concatenate(strips), window_starts(strips)
        parts = [self.log_odds(joined[starts[k : k + 500, None] + np.arange(WIDTH)]) for k in range(0, len(starts), 500)]
        return np.maximum.reduceat(np.concatenate(parts), np.cumsum(counts) - counts)

    def chance(self, strips: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] * self.highest_odds(strips) + self.scale[1])))

    def slopes(self, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weighted log loss for filters and output."""
        active, pooled = self._pooled(windows)
        miss = (1 / (1 + np.exp(-pooled @ self.output)) - labels) * weight
        back = np.repeat(miss[:, None, None] * self.output[None, None, FILTERS:-1] / active.shape[1], active.shape[1], axis=1)
        top = active.argmax(axis=1)
        rows = np.arange(len(windows))[:, None]
        back[rows, top, np.arange(FILTERS)] += miss[:, None] * self.output[:FILTERS]
        back *= active > 0
        seen = np.eye(self.filters.shape[1])[windows]
        places = active.shape[1]
        return np.stack([np.tensordot(seen[:, k : k + places], back, ((0, 1), (0, 1))) for k in range(REACH)]), pooled.T @ miss


def fit(strips: list[np.ndarray], kinds: np.ndarray, recall: float = 0.95, steps: int = 350) -> SecretNetwork | None:
    """Train, calibrate and set the threshold; None with fewer than ten findings of either label.

    ``kinds`` are numbers: below 0 for harmless runs, from 0 on for kinds of secrets.  All harmless
    kinds together weigh as much as all secret ones, and kinds of one label weigh the same.
    """
    labels = kinds >= 0
    if min(labels.sum(), (~labels).sum()) < 10:
        return None
    draw = np.random.default_rng(7)
    apart, weight = np.zeros(len(labels), bool), np.zeros(len(labels))
    for kind in np.unique(kinds):
        apart[draw.permutation(np.flatnonzero(kinds == kind))[::5]] = True
        weight[kinds == kind] = 1 / (kinds == kind).sum() / len(np.unique(kinds[labels == (kind >= 0)]))
    net = SecretNetwork(draw.normal(0, 0.3, (REACH, len(CLASSES) + 2, FILTERS)), draw.normal(0, 0.3, 2 * FILTERS + 1), np.array([1.0, 0.0]), 0.5)
    learned, kept = [s for s, a in zip(strips, apart) if not a], [s for s, a in zip(strips, apart) if a]
    starts, counts = window_starts(learned)
    x, y = np.concatenate(learned)[starts[:, None] + np.arange(WIDTH)], np.repeat(labels[~apart], counts)
    share = np.repeat(weight[~apart] / counts, counts)
    batches = draw.choice(len(y), (steps, min(len(y), 256)), p=share / share.sum())
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.filters, net.output)]
    for step, batch in enumerate(batches, 1):
        for value, (speed, size), slope in zip((net.filters, net.output), state, net.slopes(x[batch], y[batch], np.full(len(batch), 1 / len(batch)))):
            slope = slope + 1e-4 * value
            speed += 0.1 * (slope - speed)
            size += 0.01 * (slope**2 - size)
            value -= 0.02 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    odds, truth = net.highest_odds(kept), labels[apart]
    for _ in range(50):  # logistic calibration by damped Newton steps
        chance = 1 / (1 + np.exp(-(net.scale[0] * odds + net.scale[1])))
        basis = np.column_stack([odds, np.ones(len(odds))])
        curve = (basis * (chance * (1 - chance))[:, None]).T @ basis + 0.1 * np.eye(2)
        net.scale = net.scale + np.clip(np.linalg.solve(curve, basis.T @ (truth - chance) - 0.1 * (net.scale - [1, 0])), -1, 1)
    odds = net.scale[0] * odds + net.scale[1]
    lowest = min(np.quantile(odds[kinds[apart] == kind], 1 - recall, method="lower") for kind in np.unique(kinds[apart][truth]))
    # Down to the next harmless finding nothing changes for these; the middle leaves room for others on both sides.
    middle = (lowest + max(odds[~truth & (odds < lowest)], default=lowest)) / 2
    net.threshold = float(1 / (1 + np.exp(-middle)))
    net.precision = float(truth[odds >= middle].mean())
    return net


def _learned(text: str, start: int, end: int, kind: int) -> list[tuple[bytes, int]]:
    pieces = [(a, min(a + LEARNED_RUN, end)) for a in range(start, end, LEARNED_RUN)]
    return [(strip(text, a, b, alone).tobytes(), kind) for a, b in pieces for alone in (False, True)]


def _findings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Labelled findings: harmless runs with (-1) and without digits (-2), random keys by alphabet, and what the patterns find."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            known = pattern_spans(text)
            for start, end, _ in known:
                if value := CANDIDATE.search(text, start, end):
                    rows += _learned(text, *value.span(), len(KEY_ALPHABETS))
            for start, end in candidates(text, known):
                run = text[start:end]
                rows += _learned(text, start, end, -1 if any(c in run for c in string.digits) else -2)
                draw = random.Random(zlib.crc32(run.encode()))
                alphabet = draw.randrange(len(KEY_ALPHABETS))
                key = "".join(draw.choices(KEY_ALPHABETS[alphabet], k=draw.randint(20, 48)))
                before = text[max(0, start - AROUND) : start]
                rows += _learned(before + key + text[end : end + WIDTH], len(before), len(before) + len(key), alphabet)
        yield pd.DataFrame(rows, columns=["strip", "kind"])


def train(docs: DataFrame, sample_docs: int = 20_000, per_kind: int = 1_000) -> SecretNetwork | None:
    """Train on findings in about ``sample_docs`` documents, at most ``per_kind`` distinct ones of each kind."""
    texts = docs.select("text").na.drop()
    share = min(1.0, sample_docs / max(1, docs.count()))
    picked = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    found = picked.mapInPandas(_findings, "strip binary, kind int").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("strip"), "strip"))
    rows = found.withColumn("place", place).filter(F.col("place") <= per_kind).orderBy("kind", "place").toPandas()
    return fit([np.frombuffer(s, np.int8) for s in rows["strip"]], rows["kind"].to_numpy()) if len(rows) else None


def find_spans(texts: list[str | None], network: SecretNetwork | None) -> list[list[Span]]:
    """Spans of each text by start and kind; all candidates go through the network together."""
    spans, strips, places = [], [], []
    for row, text in enumerate(texts):
        spans.append(pattern_spans(text) if text else [])
        for a, b in candidates(text, spans[-1]) if text and network else ():
            strips.append(strip(text, a, b))
            places.append((row, a, b))
    for (row, a, b), chance in zip(places, network.chance(strips) if strips else ()):
        if chance >= network.threshold:
            spans[row].append((a, b, KINDS.index("learned")))
    return [sorted(s, key=lambda x: (x[0], x[2])) for s in spans]


def secret_spans(text: Column | str, network: SecretNetwork | None) -> Column:
    """array<struct(kind, start, end)> column in order of start and kind; offsets in characters, end exclusive.

    Null and empty texts have none; without a network only the patterns count.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        found = (s for k in range(0, len(texts), TEXTS_AT_ONCE) for s in find_spans(texts.iloc[k : k + TEXTS_AT_ONCE].tolist(), network))
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans] for spans in found], dtype=object)

    return scan(text)


def without_spans(text: str, spans: list[Span], mask: str) -> str:
    """The text with ``mask`` in place of every span; overlapping spans give one mask."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def masked(text: Column | str, network: SecretNetwork | None, mask: str = "[REDACTED]") -> Column:
    """The text with every secret replaced by ``mask``, found and masked in one pass; null stays null."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for k in range(0, len(texts), TEXTS_AT_ONCE):
                part = texts.iloc[k : k + TEXTS_AT_ONCE].tolist()
                yield pd.Series([without_spans(t, s, mask) if s else t for t, s in zip(part, find_spans(part, network))], dtype=object)

    return clean(text)
