"""A hashed maximum-entropy language model, trained and applied where the documents lie.

A word's probability is that of its class, times those of the steps that lead to
it within the class. Each factor is a small softmax over features of the words
before. The HEAD most frequent words form classes by rank, one step deep. All
other words are classed by their endings, and each class is a tree over the
words' hashes that gets deeper with the number of training words. Words that
meet in a leaf have their shares of its training counts. All unknown words of a
class together are one further word, with the share of words that occurred once.

The trees and the rows of hashed features grow with the training words. The
counts of rarer words stay distributed and are joined to the documents that use
them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import MIX
from marketlens.session import ensure_checkpoint_dir

HEAD, SLOTS, ENDINGS = 1024, 32, 32
HEAD_CLASSES = HEAD // SLOTS
CLASSES = HEAD_CLASSES + ENDINGS
SYMBOLS = HEAD + ENDINGS + 1  # the last stands before a text's first word
# Rows of the class table for frequent words and pairs of classes. Rarer words
# share further rows by hash. Their number grows with the square root of the
# distinct training words, so that a task can hold the tables of a large corpus.
CLASS_ROWS = 1 << 14
LEAST_ROWS, ROWS_PER_ROOT = 1 << 14, 32
# The trees get a further level once each of its leaves would have so many words.
WORDS_PER_LEAF = 128
# The most frequent words whose counts every task holds.
KNOWN = 500_000
ROUNDS = 2
BATCH = 2048
RATE = 0.3
# Squared gradients that a row starts with. Rows shared by hash serve many rare
# contexts, each of which should move them little.
FIRST_SQUARES, FIRST_SHARED = 1e-4, 1.0
BLOCK = 256

FOLDS, HELD_FOLD = 7, 2
END = b"\n"

# Bytes that are not stripped from a word's end, and the class of every pair of last
# bytes. A space stands for no byte.
SOLID = ~np.isin(np.arange(256), list(b".,;:!?\"')"))
PAIR_CLASSES = np.array([zlib.crc32(bytes((a, b)).rpartition(b" ")[2]) % ENDINGS for a in range(256) for b in range(256)], np.uint64)


def word_ids(text: str | None) -> np.ndarray:
    """Ids of the text's lower-case words and its end: hashes whose lowest bits are the class of the word's ending."""
    words = (text or "").encode().lower().split()
    words.append(END)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
    data = np.frombuffer(b"  %b " % b" ".join(words), np.uint8)
    solid = np.flatnonzero(SOLID[data])
    last = solid[np.flatnonzero(data[solid] == 32)[2:] - 1]
    endings = PAIR_CLASSES[data[last - 1].astype(np.int64) * 256 + data[last]]
    return (hashes // np.uint64(ENDINGS) * np.uint64(ENDINGS) + endings).view(np.int64)


def fold(doc_id: Column) -> Column:
    """The part of the data that a document belongs to; null ids count as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, times) over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, times = np.unique(np.concatenate([word_ids(t.as_py()) for t in batch.column(0)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(times)], names=["word", "times"])

    return documents.select("text").mapInArrow(count, "word bigint, times bigint").groupBy("word").agg(F.sum("times").alias("times"))


def count_leaves(distinct: int) -> int:
    """Leaves of all trees together, two levels deep at least."""
    leaves = ENDINGS * SLOTS**2
    while leaves * SLOTS * WORDS_PER_LEAF <= distinct:
        leaves *= SLOTS
    return leaves


def tree_levels(leaves: int) -> list[tuple[int, int]]:
    """(nodes, leaves under each of a node's SLOTS children) from the classes of endings down."""
    levels, nodes = [], ENDINGS
    while nodes < leaves:
        levels.append((nodes, leaves // nodes // SLOTS))
        nodes *= SLOTS
    return levels


@dataclass
class Vocabulary:
    """What all tasks know of the training counts."""

    total: int
    distinct: int
    words: np.ndarray  # ids, ascending
    times: np.ndarray
    head: np.ndarray  # ids of the most frequent words, ascending
    ranks: np.ndarray
    rare_below: int  # words counted less often are not in ``words``
    ending_totals: np.ndarray  # training words in each class of endings
    unknown_share: np.ndarray
    leaves: np.ndarray  # training words in each leaf, class by class
    priors: np.ndarray  # log shares of the children of each frequent class and tree node

    @property
    def row_bits(self) -> int:
        """Log2 of the rows that hashed features share in each weight table."""
        return max(LEAST_ROWS, ROWS_PER_ROOT * math.isqrt(self.distinct)).bit_length() - 1

    def leaf(self, ids: np.ndarray) -> np.ndarray:
        """Leaf of each word that is not among the most frequent."""
        below = len(self.leaves) // ENDINGS
        return (ids & (ENDINGS - 1)) * below + (ids // ENDINGS & (below - 1))

    def steps(self, symbols: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The steps within classes to all words: place of the word, node (a row of ``priors``) and child taken."""
        places = np.flatnonzero(symbols < HEAD)
        found = [(places, symbols[places] // SLOTS, symbols[places] % SLOTS)]
        places = np.flatnonzero(symbols >= HEAD)
        leaf, first = self.leaf(ids[places]), HEAD_CLASSES
        for nodes, under in tree_levels(len(self.leaves)):
            child = leaf // under
            found.append((places, first + child // SLOTS, child % SLOTS))
            first += nodes
        return tuple(map(np.concatenate, zip(*found)))

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        """Rank of frequent words, else HEAD plus the class of the ending."""
        found = (ids & (ENDINGS - 1)) + HEAD
        if len(self.head):
            place = np.minimum(np.searchsorted(self.head, ids), len(self.head) - 1)
            found = np.where(self.head[place] == ids, self.ranks[place], found)
        return found

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Training counts, 0 for words that are not in the table."""
        if not len(self.words):
            return np.zeros(len(ids), np.int64)
        # Words in order are found faster.
        ids, own = np.unique(ids, return_inverse=True)
        place = np.minimum(np.searchsorted(self.words, ids), len(self.words) - 1)
        return np.where(self.words[place] == ids, self.times[place], 0)[own]


def gather_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals, and the words frequent enough to be among the first KNOWN."""
    power = F.floor(F.log2("times")).cast("int")
    bands = counts.groupBy(power.alias("power")).agg(F.count("*").alias("words"), F.sum("times").alias("times")).collect()
    rare_below, held = 1 << 62, 0
    for band in sorted(bands, key=lambda b: -b["power"]):
        held += band["words"]
        if held > KNOWN:
            break
        rare_below = 1 << band["power"]
    table = counts.where(F.col("times") >= rare_below).toArrow()
    words, times = (table[name].to_numpy() for name in ("word", "times"))
    order = np.argsort(words)
    words, times = words[order], times[order]
    top = np.lexsort((words, -times))[:HEAD]
    ranks = np.empty(len(top), np.int64)
    ranks[np.argsort(np.argsort(top))] = np.arange(len(top))
    top = np.sort(top)

    ending = F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending")
    endings = counts.groupBy(ending).agg(F.sum("times").alias("times"), F.sum((F.col("times") == 1).cast("bigint")).alias("once")).collect()
    totals, once = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in endings:
        totals[row["ending"]], once[row["ending"]] = row["times"], row["once"]
    np.subtract.at(totals, words[top] & (ENDINGS - 1), times[top])
    np.subtract.at(once, words[top] & (ENDINGS - 1), times[top] == 1)
    distinct = sum(b["words"] for b in bands)
    made = Vocabulary(sum(b["times"] for b in bands), distinct, words, times, words[top], ranks, rare_below, totals,
                      (once + 1) / (totals + 2), np.zeros(count_leaves(distinct), np.int64), np.empty(0))
    low_bits = F.col("word").bitwiseAND(F.lit(len(made.leaves) - 1)).alias("low_bits")
    table = counts.groupBy(low_bits).agg(F.sum("times").alias("times")).toArrow()
    made.leaves[made.leaf(table["low_bits"].to_numpy())] = table["times"].to_numpy()
    np.subtract.at(made.leaves, made.leaf(words[top]), times[top])

    frequent = np.zeros(HEAD, np.int64)
    frequent[ranks] = times[top]
    children = [frequent.reshape(HEAD_CLASSES, SLOTS)]
    for nodes, under in tree_levels(len(made.leaves)):
        children.append(made.leaves.reshape(nodes, SLOTS, under).sum(axis=2))
    children = np.concatenate(children)
    shares = np.maximum(children, 1) / np.maximum(children.sum(axis=1, keepdims=True), 1)
    made.priors = np.where(children > 0, np.log(shares), -30).astype(np.float32)
    return made


@dataclass
class Weights:
    """``classes`` scores classes for each row of features, ``slots`` the words of a class."""

    classes: np.ndarray
    slots: np.ndarray

    @classmethod
    def from_counts(cls, vocabulary: Vocabulary) -> Weights:
        """The model that knows only how frequent words are."""
        rows = 1 << vocabulary.row_bits
        made = cls(np.zeros((CLASS_ROWS + rows, CLASSES), np.float32), np.zeros((rows, SLOTS), np.float32))
        times = np.zeros(HEAD)
        times[vocabulary.ranks] = vocabulary.times[np.searchsorted(vocabulary.words, vocabulary.head)]
        times = times.reshape(HEAD_CLASSES, SLOTS)
        totals = np.concatenate([times.sum(axis=1), vocabulary.ending_totals]) + 0.5
        made.classes[0] = np.log(totals / totals.sum())
        return made


    def packed(self) -> Weights:
        """In half precision, as sent to the tasks."""
        return Weights(self.classes.astype(np.float16), self.slots.astype(np.float16))

    def unpacked(self) -> Weights:
        return Weights(self.classes.astype(np.float32), self.slots.astype(np.float32))


@dataclass
class Words:
    """Words in order, with what is known of the words before each."""

    ids: np.ndarray
    symbols: np.ndarray
    rows: np.ndarray  # of the class features
    before: np.ndarray  # symbol of the word before
    id_before: np.ndarray

    def __getitem__(self, part: slice) -> Words:
        return Words(self.ids[part], self.symbols[part], self.rows[:, part], self.before[part], self.id_before[part])


def contexts(texts: list[np.ndarray], vocabulary: Vocabulary) -> Words:
    """All texts' words. Each of the two words before counts as itself, and the last two also as a pair of symbols."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    places = np.arange(lengths.sum()) + 2 * np.repeat(np.arange(1, len(texts) + 1), lengths)
    ids = np.zeros(lengths.sum() + 2 * len(texts), np.int64)
    ids[places] = np.concatenate(texts)
    symbols = np.full(len(ids), SYMBOLS - 1)
    symbols[places] = vocabulary.symbols(ids[places])
    rows = []
    for back in range(2):
        # Other bits of the hash for each distance.
        shared = CLASS_ROWS + (ids >> 5 + 15 * back & (1 << vocabulary.row_bits) - 1)
        rare = (symbols >= HEAD) & (symbols < SYMBOLS - 1)
        rows.append(np.where(rare, shared, 1 + back * SYMBOLS + symbols)[places - 1 - back])
    one, two = symbols[places - 1], symbols[places - 2]
    rows.append(1 + 2 * SYMBOLS + (one * 40_503 + two * 2_654_435_761) % (CLASS_ROWS - 1 - 2 * SYMBOLS))
    return Words(ids[places], symbols[places], np.stack(rows), one, ids[places - 1])


def _softmax(table: np.ndarray, rows: np.ndarray, always: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write the weights that the feature rows give to each choice, and return their sums; ``always`` holds logs of shares."""
    # All rows exist; with this mode numpy writes to ``out`` without a further copy.
    table.take(rows[0], axis=0, out=out, mode="clip")
    more = np.empty_like(out)
    for row in rows[1:]:
        out += table.take(row, axis=0, out=more, mode="clip")
    out += always
    # No exponential overflows or vanishes within these bounds.
    np.exp(np.clip(out, -80, 80, out=out), out=out)
    return out @ np.ones(out.shape[1], np.float32)


def _row_uses(rows: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each batch its distinct rows, and the places of each in the batch.

    Rows used about equally often share a matrix with a line for each row. Free
    fields hold the place after the batch's last. All batches are sorted at once.
    """
    sizes = np.diff(bounds)
    batch = np.repeat(np.arange(len(sizes)), sizes)
    # Batch, row and place in one number sort faster than by argsort.
    row_bits, place_bits = int(rows.max()).bit_length(), len(rows).bit_length()
    ranked = np.sort((batch << row_bits | rows) << place_bits | np.arange(len(rows)))
    places, ranked = ranked & (1 << place_bits) - 1, ranked >> place_bits
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    uses = np.diff(np.append(first, len(rows)))
    width_bits = np.frexp(uses - 1)[1].astype(np.int64)
    kind = batch[first] << 6 | width_bits
    order = np.argsort(kind, kind="stable")
    first, uses, kind, widths = first[order], uses[order], kind[order], 1 << width_bits[order]
    own, ends = rows[places[first]], np.cumsum(widths)
    ahead = np.arange(ends[-1]) - np.repeat(ends - widths, widths)
    fields = places.take(np.repeat(first, widths) + ahead, mode="clip") - np.repeat(bounds[kind >> 6], widths)
    fields = np.where(ahead < np.repeat(uses, widths), fields, np.repeat(sizes[kind >> 6], widths))
    starts = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]])).tolist()
    found: list[list[np.ndarray]] = [[] for _ in sizes]
    for begin, end in zip(starts, [*starts[1:], len(kind)]):
        found[kind[begin] >> 6].append(fields[ends[begin] - widths[begin]:ends[end - 1]].reshape(end - begin, -1))
    at = np.searchsorted(kind >> 6, np.arange(len(sizes) + 1))
    for number, matrices in enumerate(found):
        yield own[at[number]:at[number + 1]], matrices


def _sums(values: np.ndarray, matrices: list[np.ndarray]) -> np.ndarray:
    """The sum of the values at each line's places."""
    return np.concatenate([values.take(m[:, 0], axis=0) if m.shape[1] == 1 else values.take(m, axis=0).sum(axis=1) for m in matrices])


def _classes(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < HEAD, symbols // SLOTS, symbols - HEAD + HEAD_CLASSES)


def _step_rows(nodes: np.ndarray, places: np.ndarray, words: Words, bits: int) -> np.ndarray:
    """Rows for each node with the symbol before, and with the very word before."""
    nodes = nodes.astype(np.uint64) * MIX
    mixed = np.stack([nodes + words.before[places].astype(np.uint64), nodes ^ words.id_before[places].view(np.uint64)])
    mixed ^= mixed >> np.uint64(31)
    return (mixed * MIX >> np.uint64(64 - bits)).astype(np.int64)


class Trainer:
    """Gradient steps on one task's documents, with a step size for each row that shrinks with its gradients."""

    def __init__(self, weights: Weights, vocabulary: Vocabulary):
        self.start, self.vocabulary = weights, vocabulary
        self.tables = [weights.classes.copy(), weights.slots.copy()]
        self.squares = [np.full(len(t), FIRST_SHARED, np.float32) for t in self.tables]
        self.squares[0][:CLASS_ROWS] = FIRST_SQUARES
        self.seen = [np.zeros(len(t), np.float32) for t in self.tables]

    def learn(self, words: Words) -> None:
        """One step for every BATCH words."""
        bounds = np.append(np.arange(0, len(words.ids), BATCH), len(words.ids))
        self._descend(0, words.rows, None, _classes(words.symbols), bounds)
        places, nodes, children = self.vocabulary.steps(words.symbols, words.ids)
        order = np.argsort(places // BATCH, kind="stable")
        places, nodes, children = places[order], nodes[order], children[order]
        rows = _step_rows(nodes, places, words, self.vocabulary.row_bits)
        self._descend(1, rows, nodes, children, np.searchsorted(places // BATCH, np.arange(len(bounds))))

    def _descend(self, which: int, rows: np.ndarray, nodes: np.ndarray | None, target: np.ndarray, bounds: np.ndarray) -> None:
        table, squares, seen = self.tables[which], self.squares[which], self.seen[which]
        for row in rows:
            seen += np.bincount(row, minlength=len(seen))
        if which == 0:
            seen[0] += len(target)
        for begin, end, *uses in zip(bounds, bounds[1:], *(_row_uses(row, bounds) for row in rows)):
            always = table[0] if nodes is None else self.vocabulary.priors.take(nodes[begin:end], axis=0)
            held = np.zeros((end - begin + 1, table.shape[1]), np.float32)  # the last line stays zero
            gradient = held[:-1]
            gradient /= _softmax(table, rows[:, begin:end], always, gradient)[:, None]
            gradient[np.arange(end - begin), target[begin:end]] -= 1
            if which == 0:
                # Row 0 of the class table takes part in every word.
                change = gradient.sum(axis=0)
                squares[0] += np.square(change).mean()
                table[0] -= RATE * change / np.sqrt(squares[0])
            for own, matrices in uses:
                change = _sums(held, matrices)
                grown = squares[own] + np.einsum("ij,ij->i", change, change) / change.shape[1]
                squares[own] = grown
                change *= (RATE / np.sqrt(grown))[:, None]
                table[own] = np.subtract(table.take(own, axis=0), change, out=change)

    def changes(self) -> Iterator[tuple[int, int, bytes, bytes]]:
        """(table, block, uses, change) of every block of rows that was used."""
        for which, (table, start) in enumerate(zip(self.tables, (self.start.classes, self.start.slots))):
            for block in range(len(table) // BLOCK):
                rows = slice(block * BLOCK, (block + 1) * BLOCK)
                if self.seen[which][rows].any():
                    yield which, block, self.seen[which][rows].tobytes(), (table[rows] - start[rows]).astype(np.float16).tobytes()


CHANGES = pa.schema([("table", pa.int32()), ("block", pa.int32()), ("uses", pa.binary()), ("change", pa.binary())])


def train_round(documents: DataFrame, vocabulary: Vocabulary, weights: Weights) -> Weights:
    """Every task takes gradient steps on its documents; each row's changes are averaged by the tasks' use of it."""
    sent = documents.sparkSession.sparkContext.broadcast((weights.packed(), vocabulary))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, vocabulary = sent.value
        trainer = Trainer(packed.unpacked(), vocabulary)
        for batch in batches:
            for group in _in_groups(batch.column(0)):
                trainer.learn(contexts(group, vocabulary))
        for change in trainer.changes():
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(change, CHANGES)], schema=CHANGES)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for which, block, uses, change in zip(*(c.to_pylist() for c in batch.columns)):
                uses = np.frombuffer(uses, np.float32)
                change = np.frombuffer(change, np.float16).reshape(BLOCK, -1) * uses[:, None]
                held = sums.setdefault((which, block), [np.zeros_like(uses), np.zeros_like(change)])
                held[0] += uses
                held[1] += change
        for (which, block), (uses, change) in sums.items():
            mean = (change / np.maximum(uses, 1)[:, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(
                (which, block, uses.tobytes(), mean.tobytes()), CHANGES)], schema=CHANGES)

    kind = "table int, block int, uses binary, change binary"
    tables = [weights.classes.copy(), weights.slots.copy()]
    for row in documents.select("text").mapInArrow(train, kind).repartition("table", "block").mapInArrow(average, kind).collect():
        block = slice(row["block"] * BLOCK, (row["block"] + 1) * BLOCK)
        tables[row["table"]][block] += np.frombuffer(row["change"], np.float32).reshape(BLOCK, -1)
    sent.destroy()
    return Weights(*tables)


SCORED = pa.schema([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                    ("rare", pa.list_(pa.int64())), ("shares", pa.list_(pa.float64()))])


def _log10(table: np.ndarray, rows: np.ndarray, always: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log10 of the softmax at each target."""
    shares = np.empty((len(target), table.shape[1]), np.float32)
    sums = _softmax(table, rows, always, shares)
    return np.log10((shares[np.arange(len(target)), target] / sums).astype(np.float64))


def _score(texts: list[np.ndarray], vocabulary: Vocabulary, weights: Weights) -> list[tuple]:
    """SCORED of each text.

    ``rare`` lists the words whose counts are still to be added, and ``shares``
    the log10 probability within the class that each has for one count.
    """
    words = contexts(texts, vocabulary)
    ids, symbols = words.ids, words.symbols
    times, logs, within = vocabulary.counts(ids), np.zeros(len(ids)), np.zeros(len(ids))
    for at in range(0, len(ids), BATCH):
        part, own = words[at:at + BATCH], slice(at, at + BATCH)
        logs[own] = _log10(weights.classes, part.rows, weights.classes[0], _classes(part.symbols))
        places, nodes, children = vocabulary.steps(part.symbols, part.ids)
        steps = _log10(weights.slots, _step_rows(nodes, places, part, vocabulary.row_bits), vocabulary.priors[nodes], children)
        within[own] = np.bincount(places, steps, len(part.ids))
    tail = np.flatnonzero(symbols >= HEAD)
    within[tail] += np.log10((1 - vocabulary.unknown_share[ids[tail] & (ENDINGS - 1)])
                             / np.maximum(vocabulary.leaves[vocabulary.leaf(ids[tail])], 1))
    known = times > 0
    logs += np.where(known, within + np.where(symbols >= HEAD, np.log10(np.maximum(times, 1)), 0), 0)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    sums = (np.add.reduceat(x, starts).tolist() for x in (known.astype(np.int64), np.log10(times + 1.0), logs))
    rare, shares = ([x[~k] for x, k in zip(np.split(column, starts[1:]), np.split(known, starts[1:]))] for column in (ids, within))
    return list(zip(map(len, texts), *sums, rare, shares))


def _in_groups(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Word ids of the texts, some at a time."""
    group, size = [], 0
    for text in texts:
        group.append(word_ids(text.as_py()))
        size += len(group[-1])
        if size >= 16 * BATCH:
            yield group
            group, size = [], 0
    if group:
        yield group


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of all documents, by word counts (``base_score``) and by the model (``score``).

    Both learn from the documents outside the held-out part and score every
    whole text, its end included. A null text counts as empty, a null id as
    training data; repeated rows count and are scored each on their own.
    """
    ensure_checkpoint_dir(documents.sparkSession, None)
    training = documents.where(fold(F.col("doc_id")) % FOLDS != HELD_FOLD)
    counts = count_words(training).checkpoint()
    vocabulary = gather_vocabulary(counts)
    weights = Weights.from_counts(vocabulary)
    for number in range(ROUNDS):
        part = training.where(F.floor(fold(F.col("doc_id")) / FOLDS) % ROUNDS == number)
        weights = train_round(part, vocabulary, weights)

    sent = documents.sparkSession.sparkContext.broadcast((weights.packed(), vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, vocabulary = sent.value
        weights = packed.unpacked()
        for batch in batches:
            if batch.num_rows:
                rows = zip(*(row for group in _in_groups(batch.column(1)) for row in _score(group, vocabulary, weights)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), f.type) for c, f in zip(rows, SCORED))],
                                                 names=["doc_id", *SCORED.names])

    # Rows are numbered once they are stored, so that the numbers stay the same.
    scored = (documents.select("doc_id", "text")
              .mapInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, "
                               "rare array<bigint>, shares array<double>")
              .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    sent.destroy()
    ending = F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).cast("int")
    shares = F.array(*map(F.lit, vocabulary.unknown_share.tolist()))
    times = F.coalesce("times", F.lit(0))
    share = F.when(times > 0, F.col("share") + F.log10(times)).otherwise(F.log10(F.get(shares, ending)))
    rare = (scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("shares").alias("share"))))
            .join(counts.where(F.col("times") < vocabulary.rare_below), "word", "left")
            .groupBy("row").agg(F.sum((times > 0).cast("bigint")).alias("more_known"), F.sum(F.log10(times + 1)).alias("more_base"),
                                F.sum(share).alias("more_score")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    unit = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", (fold(F.col("doc_id")) % FOLDS == HELD_FOLD).alias("held_out"), "n_tokens",
        (F.col("n_known") + zero("more_known")).alias("n_known"), F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + zero("more_base") - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("score") + zero("more_score")).alias("score"))
