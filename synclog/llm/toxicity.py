"""Toxic spans and document scores from a linear-chain conditional random field.

Every token is clean or toxic.  Labels exist for documents only, so tokens are labelled first:
word forms and word beginnings that appear in toxic documents far more often than chance
allows mark the toxic tokens of those documents.  The field learns from the labelled tokens
how much each such sign counts and how toxic tokens follow each other.  Forward-backward
marginals give each token's probability; a document's score combines the highest one and
their sum, calibrated on the labelled documents.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclog.llm.words import WordTable

TOKEN = regex.compile(r"[\p{L}\p{N}]+")
BEGINNINGS = range(3, 9)


def tokens_of(text: str | None) -> list[str]:
    return TOKEN.findall(text.lower()) if text else []


def signs_of(token: str) -> list[str]:
    """The token itself, and its beginnings marked as such."""
    return [token] + ["^" + token[:n] for n in BEGINNINGS if n < len(token)]


def _scan(gain: np.ndarray, n0: np.ndarray, n1: np.ndarray, d0: np.ndarray, d1: np.ndarray) -> np.ndarray:
    """Solve r[t] = gain[t] * (n0[t] + n1[t] r[t-1]) / (d0[t] + d1[t] r[t-1]) for all t.

    Each step is a 2 x 2 matrix acting on a ratio.  The series is cut into segments that are
    worked side by side: first the product of each segment, then the ratio entering each, then all ratios.
    """
    count = len(gain)
    width = int(np.ceil(np.sqrt(count)))
    rows = -(-count // width)
    fill = lambda x, value: np.append(x, np.full(rows * width - count, value)).reshape(rows, width).T.copy()
    top0, top1, low0, low1 = fill(gain * n0, 0.0), fill(gain * n1, 1.0), fill(d0, 1.0), fill(d1, 0.0)
    a, b, c, d = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for k in range(width):
        a, b, c, d = top1[k] * a + top0[k] * c, top1[k] * b + top0[k] * d, low1[k] * a + low0[k] * c, low1[k] * b + low0[k] * d
        scale = np.maximum(np.maximum(a, b), np.maximum(c, d))
        a, b, c, d = a / scale, b / scale, c / scale, d / scale
    ratio = np.ones(rows)
    for s in range(rows - 1):
        ratio[s + 1] = (a[s] * ratio[s] + b[s]) / (c[s] * ratio[s] + d[s])
    out = np.empty((width, rows))
    for k in range(width):
        ratio = (top0[k] + top1[k] * ratio) / (low0[k] + low1[k] * ratio)
        out[k] = ratio
    return out.T.ravel()[:count]


def chain_odds(emission: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(odds of toxic, forward ratio, backward ratio) for the tokens of many texts laid end to end.

    ``emission`` is each token's log odds by itself, ``first`` marks where texts begin, and ``move``
    holds the weight of each tag (row) being followed by each tag (column).
    """
    gain = np.exp(np.clip(emission, -30, 30))
    inner = lambda edge, weight: np.where(edge, 1.0, weight)
    forward = _scan(gain, inner(first, move[0, 1]), inner(first, move[1, 1]) * ~first, inner(first, move[0, 0]), inner(first, move[1, 0]) * ~first)
    last = np.append(first[1:], True)[::-1]
    backward = _scan(gain[::-1], inner(last, move[1, 0]), inner(last, move[1, 1]) * ~last, inner(last, move[0, 0]), inner(last, move[0, 1]) * ~last)[::-1]
    return forward * backward / gain, forward, backward


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    move: np.ndarray
    calibration: np.ndarray

    def emissions(self, tokens: list[str]) -> np.ndarray:
        get = self.weights.get
        return np.array([[self.bias + sum(get(s, 0.0) for s in signs_of(t))] for t in tokens])

    def marginals(self, emissions: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of toxic for every token of every text."""
        lengths = np.array([len(e) for e in emissions])
        if not lengths.sum():
            return [np.empty(0) for _ in emissions]
        first = np.zeros(lengths.sum(), bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        odds = chain_odds(np.concatenate([e[:, 0] for e in emissions if len(e)]), first, self.move)[0]
        return np.split(odds / (1 + odds), np.cumsum(lengths)[:-1])

    def score(self, marginals: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-_summary(marginals) @ self.calibration))


def _summary(marginals: list[np.ndarray]) -> np.ndarray:
    top = np.clip([m.max(initial=0) for m in marginals], 1e-6, 1 - 1e-6)
    return np.column_stack([np.ones(len(top)), np.log(top / (1 - top)), np.log([m.sum() + 1e-3 for m in marginals])])


def telling_signs(docs: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Signs whose toxic share is too high for chance, even with as many tries as there are signs."""
    inside, outside = Counter(), Counter()
    for tokens, is_toxic in zip(docs, toxic):
        (inside if is_toxic else outside).update({s for t in set(tokens) for s in signs_of(t)})
    share, needed, found = toxic.mean(), np.log(len(inside) + 1) + 3, set()
    for sign, a in inside.items():
        b = outside[sign]
        gain = a * np.log(a / ((a + b) * share)) + (b * np.log(b / ((a + b) * (1 - share))) if b else 0)
        if a > (a + b) * share and gain >= needed:
            found.add(sign)
    return found


def fit(texts: list[str], toxic: np.ndarray, class_weight: np.ndarray, rounds: int = 60) -> ToxicityModel | None:
    """Fit the field and the calibration; None unless both classes occur."""
    docs = [tokens_of(t) for t in texts]
    if not len(docs) or toxic.all() or not toxic.any():
        return None
    signs = {s: k for k, s in enumerate(sorted(telling_signs(docs, toxic)))}
    distinct = {t: k for k, t in enumerate({t for tokens in docs for t in tokens})}
    pairs = [(k, signs[s]) for t, k in distinct.items() for s in signs_of(t) if s in signs]
    of_token, sign = np.array(pairs, np.int64).reshape(-1, 2).T
    marked = np.zeros(len(distinct), bool)
    marked[of_token] = True
    kept = [k for k, tokens in enumerate(docs) if tokens]
    token = np.concatenate([[distinct[t] for t in docs[k]] for k in kept])
    lengths = np.array([len(docs[k]) for k in kept])
    first = np.zeros(len(token), bool)
    first[np.cumsum(lengths) - lengths] = True
    tag = marked[token] & np.repeat(toxic[kept], lengths)
    seen = np.array([[np.sum((tag[:-1] == i) & (tag[1:] == j) & ~first[1:]) for j in (0, 1)] for i in (0, 1)])

    # Bias, three free moves (clean to clean is 0), one weight per sign; Adam on the likelihood per toxic token.
    x = np.concatenate([[-4.0, 0.0, 0.0, 0.0], np.full(len(signs), 2.0)])
    speed, size = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, rounds + 1):
        emission = x[0] + np.bincount(of_token, x[4 + sign], len(distinct))
        move = np.exp(np.array([[0, x[1]], [x[2], x[3]]]))
        odds, forward, backward = chain_odds(emission[token], first, move)
        miss = tag - odds / (1 + odds)
        before, now = np.column_stack([np.ones(len(token) - 1), forward[:-1]]), np.column_stack([np.ones(len(token) - 1), backward[1:]])
        both = before[:, :, None] * move * now[:, None, :]
        expected = (both / both.sum(axis=(1, 2), keepdims=True))[~first[1:]].sum(axis=0)
        by_token = np.bincount(token, miss, len(distinct))
        slope = np.concatenate([[miss.sum()], (seen - expected).ravel()[1:], np.bincount(sign, by_token[of_token], len(signs))])
        slope = slope / max(1, tag.sum()) - 1e-3 * x
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        x += 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    model = ToxicityModel(dict(zip(signs, x[4:].tolist())), float(x[0]), np.exp(np.array([[0, x[1]], [x[2], x[3]]])), np.zeros(3))
    summary = _summary(model.marginals([model.emissions(tokens) if tokens else np.empty((0, 1)) for tokens in docs]))
    for _ in range(30):  # Newton steps of a ridge-stabilised logistic regression
        chance = 1 / (1 + np.exp(-summary @ model.calibration))
        slope = summary.T @ (class_weight * (toxic - chance)) - 0.1 * model.calibration
        curve = (summary * (class_weight * chance * (1 - chance))[:, None]).T @ summary + 0.1 * np.eye(3)
        model.calibration = model.calibration + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = 1500) -> ToxicityModel | None:
    """Fit on about ``docs_per_class`` documents (doc_id, text) of each class of ``labels`` (doc_id, toxic), picked by a hash of the id."""
    known = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, docs_per_class / sizes[1]).otherwise(docs_per_class / sizes[0])
    # At most about twice docs_per_class rows of two numbers.
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").toPandas()
    toxic = rows["toxic"].to_numpy() == 1
    weight = np.where(toxic, max(1, sizes[1] / docs_per_class), max(1, sizes[0] / docs_per_class))
    return fit(rows["text"].tolist(), toxic, weight / weight.mean())


def toxicity(text: Column | str, model: ToxicityModel | None) -> Column:
    """struct(score, spans) column: probability that the text is toxic, and the offsets of its toxic tokens.

    Null and empty texts get the score of a text without signs; without a model all scores are 0.
    """

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model.emissions if model else None)
        for texts in batches:
            if model is None:
                yield pd.DataFrame({"score": 0.0, "spans": [[] for _ in texts]})
                continue
            marginals = []
            rows = list(table.rows(texts, tokens_of))
            for part in range(0, len(rows), 1000):
                marginals += model.marginals(rows[part : part + 1000])
            spans = []
            for text, chances in zip(texts, marginals):
                toxic = set(np.flatnonzero(chances >= 0.5).tolist())
                found = enumerate(TOKEN.finditer(text.lower())) if toxic else ()
                spans.append([{"start": m.start(), "end": m.end()} for k, m in found if k in toxic])
            yield pd.DataFrame({"score": model.score(marginals), "spans": spans})

    return judge(text)
