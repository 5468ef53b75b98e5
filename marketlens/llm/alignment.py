"""How the tokens of two tokenizers line up in the same texts, and which pairs go together most often.

Both encodings of a batch of documents are flat Arrow arrays. Token lengths
summed up within each document give the byte at which every token ends, and a
hash join on document and end finds where both tokenizers cut. Pairs are counted
per batch in Arrow; Spark adds the counts up over the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bpe import WORDS, byte_characters
from marketlens.llm.common import stored

# Texts encoded at once, in bytes; a longer text is encoded on its own.
TEXT_BYTES = 2_000_000
# So many of the most frequent pairs travel to every task (16 bytes each); Spark joins the rest.
FREQUENT_PAIRS = 1 << 19
# A pair of ids as one number: first id x SECOND + second id.
SECOND = 1 << 31

KEPT = ["doc_id", "row", "n_a", "n_b", "n_groups", "groups_sha256"]
COUNTS = "doc_id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string"
LINKS = COUNTS + ", pairs array<bigint>"
SCORES = COUNTS + ", n_links bigint, n_best bigint, count_sum bigint, rare array<bigint>"


class ByteLevelTokens:
    """Ids and token bytes of a byte-level BPE definition in the tokenizers library's JSON format.

    The strings of special tokens are plain text here. Only definitions whose
    ids follow the order of their merges are accepted.
    """

    def __init__(self, definition: str):
        import tiktoken

        spec, to_byte = json.loads(definition), byte_characters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        made = [spec["model"]["vocab"][token] for token in merged]
        if made != sorted(made) or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("expected a byte-level BPE tokenizer whose ids follow its merges")
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        pieces = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            pieces[i] = token
        self.pieces = pa.array(pieces, pa.binary())

    def encode(self, text: str) -> np.ndarray:
        """The ids of a space and the text."""
        return self._encoding.encode_to_numpy(" " + text, disallowed_special=())


class SentencePieceTokens:
    """Ids and token bytes of a SentencePiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        self.pieces = pa.array(
            [bytes([int(p[1:-1], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in ((i, self._model.id_to_piece(i)) for i in ids)], pa.binary())

    def encode(self, text: str) -> np.ndarray:
        return self._model.encode_as_numpy(text)


@lru_cache(maxsize=4)
def _tokenizers(definition: str, model: bytes):
    """Both tokenizers and the decimal text of every id with each separator, once per Python process."""
    a, b = ByteLevelTokens(definition), SentencePieceTokens(model)
    ids = range(max(len(a.pieces), len(b.pieces)))
    return a, b, pa.array([f"{i}{mark}" for mark in ",|;" for i in ids], pa.string())


def _flat(lists: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*lists, np.empty(0, np.int64)]).astype(np.int32)))


def _same_bytes(ids: pa.ListArray, pieces: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether the joined bytes of each document's tokens are its text."""
    data = memoryview(pieces.take(ids.flatten()).buffers()[2] or b"").cast("B")  # bytes as unsigned numbers
    sizes = np.concatenate([[0], np.cumsum(_sums(ids, pc.binary_length(pieces)))]).astype(np.int64)
    return np.array([data[a:b] == text for a, b, text in zip(sizes, sizes[1:], texts)], bool)


def _sums(ids: pa.ListArray, sizes: pa.Array) -> np.ndarray:
    """The summed sizes of each document's tokens."""
    total = np.concatenate([[0], np.cumsum(sizes.take(ids.flatten()).to_numpy(), dtype=np.int64)])
    offsets = ids.offsets.to_numpy()
    return total[offsets[1:]] - total[offsets[:-1]]


def _ends(ids: pa.ListArray, pieces: pa.Array) -> pa.Table:
    """(doc, end, place): the document of each token, the byte at which it ends there, and its place in the batch."""
    parents = pc.list_parent_indices(ids)
    total = np.cumsum(pc.binary_length(pieces).take(ids.flatten()).to_numpy(), dtype=np.int64)
    before = np.concatenate([[0], total])[ids.offsets.to_numpy()[:-1]]
    return pa.table({"doc": parents, "end": pa.array(total - before[parents.to_numpy()]), "place": pa.array(np.arange(len(total)))})


def _align(texts: list[str], a, b, numbers: pa.Array) -> dict[str, pa.Array]:
    """Per text: tokens on both sides, groups, the digest of the groups and the linked id pairs."""
    ids_a, ids_b = (_flat([side.encode(t) if t else np.empty(0, np.int32) for t in texts]) for side in (a, b))
    spaced = [b" " + t.encode() if t else b"" for t in texts]
    same = _same_bytes(ids_a, a.pieces, spaced) & _same_bytes(ids_b, b.pieces, spaced)
    if not same.all():
        ids_a, ids_b = (_flat([np.asarray(l) if ok else np.empty(0, np.int32) for l, ok in zip(ids.to_numpy(zero_copy_only=False), same)])
                        for ids in (ids_a, ids_b))
    joined = _ends(ids_a, a.pieces).join(_ends(ids_b, b.pieces), ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    joined = joined.sort_by([("place", "ascending"), ("place_b", "ascending")])
    last_a, last_b = joined["place"].to_numpy(), joined["place_b"].to_numpy()
    flat_a, flat_b = ids_a.flatten().to_numpy().astype(np.int64), ids_b.flatten().to_numpy().astype(np.int64)
    pairs = flat_a[last_a] * SECOND + flat_b[last_b]
    links = np.bincount(joined["doc"].to_numpy(), minlength=len(texts))

    # Every group is written as its first side's ids, then its second side's; each id carries its separator.
    group_a = np.searchsorted(last_a, np.arange(len(flat_a)))
    group_b = np.searchsorted(last_b, np.arange(len(flat_b)))
    place_a = np.arange(len(flat_a)) + np.concatenate([[0], last_b + 1])[group_a]
    place_b = np.arange(len(flat_b)) + (last_a + 1)[group_b]
    written, kinds = np.empty(len(flat_a) + len(flat_b), np.int64), len(numbers) // 3
    mark_a, mark_b = np.zeros(len(flat_a), np.int64), np.zeros(len(flat_b), np.int64)
    mark_a[last_a], mark_b[last_b] = kinds, 2 * kinds
    written[place_a], written[place_b] = flat_a + mark_a, flat_b + mark_b
    text = numbers.take(pa.array(written))
    data = memoryview(text.buffers()[2] or b"")
    byte = np.concatenate([[0], np.cumsum(pc.binary_length(text).to_numpy(), dtype=np.int64)])
    starts = byte[ids_a.offsets.to_numpy() + ids_b.offsets.to_numpy()]
    digests = [sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(starts, starts[1:])]

    offsets = np.concatenate([[0], np.cumsum(links)]).astype(np.int32)
    return {"n_a": ids_a.value_lengths().cast(pa.int64()), "n_b": ids_b.value_lengths().cast(pa.int64()),
            "n_groups": pa.array(links), "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(offsets), pa.array(pairs))}


def _slices(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > TEXT_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def token_links(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Each document's tokens, groups and linked pairs; ``row`` tells rows apart.

    ``definition`` is a byte-level tokenizer's JSON, ``model`` a SentencePiece
    model. A document has no tokens if its text is null or empty, or if either
    tokenizer's tokens do not spell it out byte for byte.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, numbers = _tokenizers(definition, model)
        for batch in batches:
            for part in _slices(texts := [t or "" for t in batch["text"].to_pylist()]):
                keys = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_pydict({"doc_id": keys["doc_id"], "row": keys["row"]} | _align(texts[part], a, b, numbers))

    rows = documents.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInArrow(align, LINKS)


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, count): how many links of all documents hold each pair of ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.table({"pair": batch["pairs"].flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["pair", "count"]).to_batches()

    return links.select("pairs").mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))


def alignment_report(documents: DataFrame, definition: str, model: bytes, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Per document: token, group and link counts, the digest of its groups, and how common its pairs are.

    ``n_best`` counts the links whose pair is the most frequent one of its
    second id, ``count_sum`` adds up the corpus-wide counts of all links.
    Repeated rows count each on their own. An empty table gives an empty result,
    and further columns are ignored.
    """
    links = stored(token_links(documents, definition, model))
    counts = pair_counts(links).withColumn("id", F.col("pair") % SECOND)
    counts = stored(counts)
    # One row for each id of the second vocabulary.
    most = F.broadcast(counts.groupBy("id").agg(F.max("count").alias("most")))
    counts = counts.join(most, "id").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    top = counts.orderBy(F.col("count").desc(), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
    # A last pair that no document holds ends every search.
    sentinel = (np.iinfo(np.int64).max, 0, False)
    known = links.sparkSession.sparkContext.broadcast([np.append(top[c].to_numpy(), end) for c, end in zip(top.column_names, sentinel)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers, best = known.value
        for batch in batches:
            lists, found = batch["pairs"], batch["pairs"].flatten().to_numpy()
            place = np.searchsorted(pairs, found)
            hit = pairs[place] == found
            offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])
            rare = np.concatenate([[0], np.cumsum(total(~hit))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in KEPT), lists.value_lengths().cast(pa.int64()),
                pa.array(total(hit & best[place])), pa.array(total(np.where(hit, numbers[place], 0))),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(found[~hit]))], names=[*KEPT, "n_links", "n_best", "count_sum", "rare"])

    scored = stored(links.mapInArrow(score, SCORES))
    rest = scored.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row").agg(
        F.sum("count").alias("rest_sum"), F.count_if("best").alias("rest_best"))
    total = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best", "rest_best"), total("count_sum", "rest_sum"), "groups_sha256")
