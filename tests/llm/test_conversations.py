"""The tree of shared conversation beginnings against brute force, in tries of every size."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marketlens.llm import conversations


def made_up_turns():
    """Conversations made up for the test: common beginnings, copies, gaps in the numbers, odd and repeated rows."""
    draw, rows = random.Random(5), []
    for c in [*range(0, 60), *range(200, 330), 407, 500, *range(501, 520)]:
        for turn in range(draw.choice((1, 2, 3, 5, 9))):
            text = draw.choice(("hi", "hello ü", "", None, "go on", "hi" * 40 + draw.choice("ab"), f"only {draw.randrange(400)}"))
            rows.append((c, turn, draw.choice(("user", "user", None)), text))
    rows += [(600 + i, turn, "user", f"turn {turn}") for i in range(30) for turn in range(6)]
    rows += [(700, turn, "user", "again") for turn in range(300)]
    rows += rows[40:50] + [(30, None, "user", "first"), (30, None, "user", "before"), (None, 1, "user", "lost"), (None, None, None, None)]
    draw.shuffle(rows)
    return rows


def plain_paths(rows):
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(found)] for c, found in turns.items()}
    opening = lambda c: zlib.crc32(str(c).encode()) % 6
    return own, {c: own.get(c - c % 100, [])[:opening(c)] + path[opening(c):] for c, path in own.items()}


def plain_tree(paths):
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
    return Counter((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node],
                    saved[node], sha256(ends(node).encode()).hexdigest()) for node, found in members.items())


@pytest.mark.parametrize("size", [1, 40, 250_000])
def test_nodes_equal_brute_force(spark, monkeypatch, size):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").selectExpr("*", "1 AS path", "2 AS size", "3 AS part")
    own, rebuilt = plain_paths(rows)
    # The workers read the size from the function they get.
    tries = conversations._tries
    monkeypatch.setattr(conversations, "_tries", lambda batches: tries(batches, size))
    paths = conversations.conversation_paths(turns)
    assert Counter(map(tuple, conversations.prefix_report(paths).collect())) == plain_tree(own)
    got = conversations.prefix_report(conversations.with_shared_openings(paths))
    assert Counter(map(tuple, got.collect())) == plain_tree(rebuilt)
    assert conversations.prefix_report(paths.limit(0)).count() == 0


def test_double_array_finds_all_transitions():
    draw, array, known = np.random.default_rng(3), conversations.DoubleArray(4), {}
    states = np.array([0])
    for _ in range(6):
        children = [(s, c) for s in states for c in draw.choice(500, draw.integers(0, 40), replace=False)] or [(states[0], 7)]
        parents, codes = np.array(children).T
        slots = array.add(parents, codes)
        known |= dict(zip(children, slots))
        states = draw.choice(slots, min(len(slots), 60), replace=False)
    assert len(set(known.values())) == len(known)
    parents, codes = np.array(list(known)).T
    assert (array.step(parents, codes) == list(known.values())).all()
    with pytest.raises(ValueError):
        array.step(np.array([0]), np.array([501]))
