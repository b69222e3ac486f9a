"""Byte-pair encoding and decoding with a public tokenizer file.

The distinct words of a batch are visited in sorted order, which is the depth-first order of
the trie that holds them.  The state of a trie node is the last token of its prefix: a
prefix ends in the one vocabulary token that byte-pair merging leaves standing after the
last token of the shorter prefix before it.  A word reuses the states of the prefix it
shares with its predecessor, so each shared prefix is encoded once.

Encoding is row-wise: no row leaves its partition, and any row can be recomputed alone.
Null texts are encoded as empty texts.
"""

import gc
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from synclog.llm.words import sha256_hex

# From here on, Unicode versions disagree on which characters are letters; chunks with such
# characters are split into words by the tokenizer library itself.
FIRST_UNSETTLED = 0x530
SPACES = " \t\n\r\x0b\x0c\x85\xa0"


def _members(category: str) -> str:
    """The settled characters of a general category, for use in a character class."""
    return "".join(chr(c) for c in range(FIRST_UNSETTLED) if unicodedata.category(chr(c))[0] == category)


def _word_pattern() -> str:
    """The split into words that byte-level BPE vocabularies of this family are defined on."""
    letters, digits = _members("L"), _members("N")
    return (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{SPACES}{letters}{digits}]+"
            f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


def _byte_symbols() -> dict[str, int]:
    """Printable stand-in character -> byte, as byte-level vocabularies spell their tokens."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


NEVER = 1 << 60
NO_TOKEN = 1 << 31


class ByteBpe:
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str, cached_words: int = 200_000):
        spec = json.loads(tokenizer_json)
        symbols = _byte_symbols()

        def raw(token: str) -> bytes:
            return bytes(symbols[c] for c in token)

        self.vocab = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.ranks, self.made_from = {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            self.ranks[a, b] = rank
            self.made_from.setdefault(a + b, (a, b, rank))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = {i: t for t, i in self.vocab.items()} | {i: s.encode() for s, i in self.special.items()}
        self.longest = max(map(len, self.vocab))
        self.chunks = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
        self.words = re.compile(_word_pattern())
        self.unsettled = re.compile(f"[{chr(FIRST_UNSETTLED)}-\U0010ffff]")
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.cached_words = cached_words
        self.cache: dict[str, bytes] = {}
        self.neighbours: dict[int, bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The pieces that stand at one side of a token while it is merged, each with the rank that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known, piece, until = [], token, NEVER
            while piece in self.made_from:
                known.append((piece, until))
                until = self.made_from[piece][2]
                piece = self.made_from[piece][side]
            known = self.edges[side][token] = [(piece, until), *reversed(known)]
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens as they are when they stand side by side.

        Merging goes by rising rank, so a merge across the border happens if its rank comes
        up while both of its pieces stand at the border; the left one of two equal pairs goes first.
        """
        rights = self._edge(self.token_bytes[right], 0)
        lefts = self._edge(self.token_bytes[left], 1) if left != NO_TOKEN else [(b"", NEVER)]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            rank = self.ranks.get((a, b), NEVER)
            if rank < a_until and rank <= b_until and rank < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each word as little-endian int32 bytes."""
        vocab, longest, neighbours = self.vocab, self.longest, self.neighbours
        if len(neighbours) > 300_000:
            neighbours.clear()
        out = {}
        path = b""
        ends_in, starts_at = [NO_TOKEN], [0]  # for each prefix of the path: its last token and where that begins
        for data, word in sorted((w.encode(), w) for w in words):
            shared, most = 0, min(len(path), len(data))
            if data[:most] == path[:most]:
                shared = most
            else:
                while data[shared] == path[shared]:
                    shared += 1
            del ends_in[shared + 1 :], starts_at[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                    token = vocab.get(data[start:end])
                    if token is not None:
                        pair = ends_in[start] << 32 | token
                        apart = neighbours.get(pair)
                        if apart is None:
                            apart = neighbours[pair] = self._stay_apart(ends_in[start], token)
                        if apart:
                            break
                ends_in.append(token)
                starts_at.append(start)
            path = data
            ids, end = [], len(data)
            while end:
                ids.append(ends_in[end])
                end = starts_at[end]
            out[word] = np.array(ids[::-1], dtype="<i4").tobytes()
        return out

    def _words_of(self, chunk: str) -> list[str]:
        settled = chunk.isascii() or not self.unsettled.search(chunk)
        if settled and chunk[0] == " " and chunk[1:].isalpha():
            return [chunk]
        if not settled:
            from tokenizers.pre_tokenizers import ByteLevel

            pieces = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str(chunk)
            return [chunk[a:b] for _, (a, b) in pieces]
        return self.words.findall(chunk)

    def _learn(self, chunks: set[str]) -> None:
        """Encode new chunks; their distinct new words go through the trie together.

        What is cached forms no cycles, so the garbage collector is kept from walking it again and again.
        """
        gc.disable()
        words = {c: self._words_of(c) for c in chunks}
        known = self.encode_words([*{w for ws in words.values() for w in ws}])
        for chunk, ws in words.items():
            self.cache[chunk] = b"".join(map(known.__getitem__, ws))
        gc.enable()

    def encode_batch(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text.  A chunk is a run of spaces and what follows up to the next space.

        Texts that repeat within a block, as in a mix that takes documents twice, are encoded once.
        """
        for first in range(0, len(texts), 250):
            block = texts[first : first + 250]
            distinct, split = dict.fromkeys(block), []
            for text in distinct:
                parts = self.split_special.split(text or "") if self.split_special else [text or ""]
                split.append([c for p in parts for c in ([p] if p in self.special else self.chunks.findall(p))])
            new = {c for chunks in split for c in chunks if c not in self.cache}
            if len(self.cache) + len(new) > self.cached_words:
                self.cache.clear()
                new = {c for chunks in split for c in chunks}
            self._learn(new - self.special.keys())
            self.cache |= {s: np.array([i], dtype="<i4").tobytes() for s, i in self.special.items()}
            for text, chunks in zip(distinct, split):
                distinct[text] = np.frombuffer(b"".join(map(self.cache.__getitem__, chunks)), dtype="<i4")
            yield from map(distinct.__getitem__, block)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")


def encode_text(text: Column | str, tokenizer_json: str) -> Column:
    """array<int> column with the token ids of each text."""

    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = ByteBpe(tokenizer_json)
        for texts in batches:
            # Token ids take several times the room of the text, so they leave in small batches.
            for first in range(0, len(texts), 250):
                yield pd.Series(list(codec.encode_batch(texts.iloc[first : first + 250].tolist())), dtype=object)

    return token_ids(text)


def round_trip(text: Column | str, tokenizer_json: str) -> Column:
    """struct column: number of tokens, digest of the ids, and digest of the text they decode to."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = ByteBpe(tokenizer_json)
        decimal = {i: str(i) for i in codec.token_bytes}
        for texts in batches:
            rows = []
            for encoded in codec.encode_batch(texts.tolist()):
                ids = encoded.tolist()
                rows.append((len(ids), sha256_hex(",".join(map(decimal.__getitem__, ids))), sha256_hex(codec.decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
