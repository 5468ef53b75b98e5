"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer.

The encoding of a word is found prefix by prefix. Of all tokens that end a
prefix exactly one can be the last of the prefix's own encoding: the one that
may follow the last token of the shorter prefix before it. Back-pointers from
the whole word then give its ids, in time linear in the word for any input.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import digest

# How byte-level tokenizers cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words kept with their ids; a full cache starts anew and falls back on the one before.
CACHED_WORDS = 350_000
CACHED_LENGTH = 64
NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _WordCache(dict):
    """Ids of words, found when first asked for."""

    def __init__(self, encode_word: Callable[[bytes], tuple[int, ...]]):
        self.encode_word = encode_word
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or self.encode_word(word.encode())
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class BytePairEncoder:
    """Encodes and decodes with a byte-level BPE definition in the tokenizers library's JSON format.

    Only such definitions are accepted as this encoder reproduces exactly: no
    normalizer, and each token made by one merge.
    """

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"], split["type"], spec["normalizer"], split["add_prefix_space"]) != ("BPE", "ByteLevel", None, False):
            raise ValueError("expected a byte-level BPE tokenizer without normalizer or prefix space")
        to_byte = byte_characters()
        self.ids = {bytes(map(to_byte.__getitem__, token)): i for token, i in model["vocab"].items()
                    if all(c in to_byte for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merges = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            a, b = (self.ids[bytes(map(to_byte.__getitem__, side))] for side in (left, right))
            made = self.ids[bytes(map(to_byte.__getitem__, left + right))]
            if made in self.parts:
                raise ValueError(f"token {made} is made by two merges")
            self.merges[a, b] = rank
            self.parts[made] = (rank, a, b)

    def __reduce__(self):
        return BytePairEncoder, (self.definition,)

    @cached_property
    def automaton(self):
        """Finds every token that ends at each byte; bytes stand as the characters of the same numbers."""
        found = ahocorasick.Automaton()
        for token, i in self.ids.items():
            found.add_word(token.decode("latin-1"), (len(token), i, self._follows[i]))
        found.make_automaton()
        return found

    @cached_property
    def pieces(self) -> dict[int, bytes]:
        return {i: token for token, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}

    @cached_property
    def sizes(self) -> dict[int, int]:
        return {i: len(token) for token, i in self.ids.items()}

    @cached_property
    def cut_special(self):
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    @cached_property
    def _edges(self) -> tuple[dict, dict]:
        """What _edge found for token ends and starts."""
        return {}, {}

    @cached_property
    def _follows(self) -> dict[int, dict[int, bool]]:
        """What may_follow found, by right and left token."""
        return {i: {} for i in self.ids.values()}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one end of a token while it was merged, each with the merge that used it up."""
        known = self._edges[side]
        if token not in known:
            pieces, used, piece = [], NEVER, token
            while True:
                pieces.append((piece, used))
                if piece not in self.parts:
                    break
                used, *both = self.parts[piece]
                piece = both[side]
            known[token] = pieces
        return known[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joined bytes leaves exactly these two tokens.

        It does unless a merge across their border comes before the merges that
        use up its two pieces; of equal merges the one further left comes first.
        """
        answer = True
        for a, a_used in self._edge(left, 1):
            for b, b_used in self._edge(right, 0):
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_used and rank <= b_used:
                    answer = False
        self._follows[right][left] = answer
        return answer

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        if word in self.ids:
            return (self.ids[word],)
        last = [0] * (len(word) + 1)  # the last token of each prefix's own encoding
        solved = 0
        for end, (size, token, follows) in self.automaton.iter(word.decode("latin-1")):
            if solved <= end:
                before = end + 1 - size
                if before:
                    fits = follows.get(last[before])
                    if fits is None:
                        fits = self.may_follow(last[before], token)
                    if not fits:
                        continue
                solved = end + 1
                last[solved] = token
        ids, end, sizes = [], len(word), self.sizes
        while end:
            ids.append(last[end])
            end -= sizes[last[end]]
        return tuple(ids[::-1])

    @cached_property
    def _words(self) -> _WordCache:
        return _WordCache(self.encode_word)

    @cached_property
    def split_words(self) -> Callable[[str], list[str]]:
        return regex.compile(WORDS).findall

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; the strings of special tokens get their own ids."""
        parts = []
        for part in self.cut_special.split(text) if self.cut_special else [text]:
            if part in self.special:
                parts.append(np.array([self.special[part]], np.int32))
            elif part:
                found = map(self._words.__getitem__, self.split_words(part))
                parts.append(np.fromiter(chain.from_iterable(found), np.int32))
        return np.concatenate(parts) if parts else np.empty(0, np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode(errors="replace")


_ENCODERS: dict[str, BytePairEncoder] = {}


def _encoder(definition: str) -> BytePairEncoder:
    """One encoder per Python process and definition, so that its caches serve every batch."""
    if definition not in _ENCODERS:
        _ENCODERS[definition] = BytePairEncoder(definition)
    return _ENCODERS[definition]


def encode_column(definition: str) -> Callable[[Column], Column]:
    """A column function from texts to arrays of ids. A null or empty text has no ids."""
    def apply(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        # Encoding leaves no reference cycles, and looking for them in the large caches takes long.
        gc.disable()
        try:
            ids = [encoder.encode(text.as_py() or "") for text in texts]
        finally:
            gc.enable()
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return F.arrow_udf(apply, "array<int>")


def decode_column(definition: str) -> Callable[[Column], Column]:
    """A column function from arrays of ids to texts. A null array gives an empty text."""
    def apply(ids: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        flat = ids.flatten().to_numpy()
        return pa.array((encoder.decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)), pa.string())

    return F.arrow_udf(apply, "string")


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` with ``ids``, the token ids of each whole text, in place of any column of that name."""
    return documents.withColumn("ids", encode_column(definition)("text"))


def round_trip_report(documents: DataFrame, definition: str) -> DataFrame:
    """Per document: the number of its tokens, and digests of its ids and of the text decoded from them.

    Repeated rows are encoded each on their own; an empty table gives an empty result.
    """
    encoded = encode_documents(documents.select("doc_id", "text"), definition)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                          digest(decode_column(definition)("ids")).alias("decoded_sha256"))
