"""Language identification with unigram models whose word segmentations are summed out.

Every language has its own probabilities over the pieces of one fixed public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, computed by a forward
pass; training re-estimates the piece probabilities from the expected counts of the same
sum (expectation-maximisation).  A text's score is the sum over its words.

Words of equal length are scored together as one matrix, and each distinct word once per
task, since texts share most of theirs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclog.llm.words import WordTable

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"
# Probability of a letter that no piece covers, in every language.
STRAY_LETTER = 1e-9


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case, each with the mark that opens a word."""
    return [WORD_START + w for w in LETTERS.findall(text.lower())] if text else []


def read_pieces(model_path: str) -> list[str]:
    """The lower-cased letter pieces of a sentencepiece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())} | {WORD_START}
    return sorted(p for p in pieces if (p.lstrip(WORD_START) or "a").isalpha())


class PieceTrie:
    """The vocabulary as a table: node and letter lead to the next node; node 0 is a dead end, node 1 the root."""

    def __init__(self, pieces: list[str]):
        self.letters = {c: k + 1 for k, c in enumerate(sorted({c for p in pieces for c in p}))}
        nodes, step = {"": 1}, []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes) + 1
                    step.append((nodes[piece[: end - 1]], self.letters[piece[end - 1]], nodes[piece[:end]]))
        self.next = np.zeros((len(nodes) + 1, len(self.letters) + 1), np.int32)
        for node, letter, to in step:
            self.next[node, letter] = to
        self.is_piece = np.zeros(len(nodes) + 1, bool)
        self.is_piece[[nodes[p] for p in pieces]] = True
        self.longest = max(map(len, pieces), default=1)

    def matrices(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of equal length together: their places in ``words``, and their letters as numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for places in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for part in np.array_split(places, len(places) * int(lengths[places[0]]) // 40_000 + 1 if len(places) else 1):
                if len(part):
                    letters = [[self.letters.get(c, 0) for c in words[i]] for i in part]
                    yield part, np.array(letters, np.int32)

    def pieces_from(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each piece length that occurs: the node that the letters from each position on lead to."""
        node = self.next[1][letters]
        found = [node]
        for size in range(2, min(self.longest, letters.shape[1]) + 1):
            node = self.next[node[:, :-1], letters[:, size - 1 :]]
            if not node.any():
                break
            found.append(node)
        return found


def log_forward(found: list[np.ndarray], chances: np.ndarray) -> list[np.ndarray]:
    """Log of the summed probability of all segmentations of each prefix: one (word x language) array per prefix.

    The sums of the last few prefixes are kept relative to the newest, so long words cannot underflow.
    """
    recent = [np.ones((len(found[0]), chances.shape[1]))]
    logs = [np.zeros_like(recent[0])]
    for end in range(1, found[0].shape[1] + 1):
        total = recent[-1] * chances[found[0][:, end - 1]]
        for size in range(2, min(len(found), end) + 1):
            total += recent[-size] * chances[found[size - 1][:, end - size]]
        logs.append(logs[-1] + np.log(total))
        recent = [r / total for r in recent[max(0, len(recent) - len(found) + 1) :]] + [np.ones_like(total)]
    return logs


def _expected_uses(trie: PieceTrie, chances: np.ndarray, words: list[str], counts: np.ndarray) -> np.ndarray:
    """Expected uses of each node's piece by each language, given how often the language has each word."""
    used = np.zeros_like(chances)
    with np.errstate(divide="ignore"):
        log_chances = np.log(chances)
    for places, letters in trie.matrices(words):
        found = trie.pieces_from(letters)
        before, length = log_forward(found, chances), letters.shape[1]
        after = [np.zeros_like(before[0])] * (length + 1)
        for start in range(length - 1, -1, -1):
            sizes = range(1, min(len(found), length - start) + 1)
            after[start] = np.logaddexp.reduce([log_chances[found[z - 1][:, start]] + after[start + z] for z in sizes])
        for size, nodes in enumerate(found, 1):
            for start in range(nodes.shape[1]):
                node = nodes[:, start]
                share = np.exp(before[start] + log_chances[node] + after[start + size] - before[-1]) * counts[places]
                for k in range(chances.shape[1]):
                    used[:, k] += np.bincount(node, share[:, k], len(used))
    return used


@dataclass
class LanguageModel:
    """Piece probabilities, one row per trie node and one column per language."""

    languages: list[str]
    trie: PieceTrie
    chances: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for places, letters in self.trie.matrices(words):
            out[places] = log_forward(self.trie.pieces_from(letters), self.chances)[-1]
        return out


def fit(pieces: list[str], word_counts: pd.DataFrame, rounds: int = 4) -> LanguageModel | None:
    """Fit the piece probabilities to rows of (lang, word, n); None without rows."""
    if not len(word_counts):
        return None
    table = word_counts.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0)
    # Letters that no training word has would only widen the table; they count as stray.
    letters = set().union(*table.index) | {WORD_START}
    trie = PieceTrie([p for p in pieces if letters.issuperset(p)])
    # Any single letter may stand alone, also one that is no piece or not in the vocabulary at all.
    least = np.zeros((len(trie.next), 1))
    least[trie.next[1]] = STRAY_LETTER
    chances = np.maximum(trie.is_piece[:, None] / trie.is_piece.sum(), least) * np.ones((1, table.shape[1]))
    for _ in range(rounds):
        used = (_expected_uses(trie, chances, list(table.index), table.to_numpy(float)) + 0.01) * trie.is_piece[:, None]
        chances = np.maximum(used / used.sum(axis=0), least)
    return LanguageModel([str(c) for c in table.columns], trie, chances)


def sampled_word_counts(labelled: DataFrame, docs_per_language: int) -> pd.DataFrame:
    """(lang, word, n) over about ``docs_per_language`` labelled documents of each language, picked by a hash of their text."""
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return pd.DataFrame(columns=["lang", "word", "n"])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)])
    picked = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    words = picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    return words.groupBy("lang", F.concat(F.lit(WORD_START), "word").alias("word")).agg(F.count("*").alias("n")).toPandas()


def train(labelled: DataFrame, pieces: list[str], docs_per_language: int = 200) -> LanguageModel | None:
    """Model of the languages that ``labelled`` (text, lang) names; None if it has no labelled text."""
    return fit(pieces, sampled_word_counts(labelled, docs_per_language))


def identify(text: Column | str, model: LanguageModel | None) -> Column:
    """struct(lang_pred, score) column: the likeliest language and its posterior probability.

    A null text, a text without letters, and any text without a model are ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model.score_words if model else None)
        for texts in batches:
            rows = []
            for scores in table.rows(texts, letter_words):
                if model is None or not len(scores):
                    rows.append((UNKNOWN, 0.0))
                    continue
                total = scores.sum(axis=0)
                chance = np.exp(total - total.max())
                rows.append((model.languages[int(chance.argmax())], float(chance.max() / chance.sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)
