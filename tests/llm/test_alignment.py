"""Token groups and pair counts of two tokenizers against a plain loop with the public libraries."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import alignment
from marketlens.llm.bpe import byte_characters
from marketlens.llm.queries import TOKENIZER, piece_model, tokenizer_definition
from tests.llm.rows import odd_documents, table


def _ends(tokens):
    place, ends = 0, {}
    for k, (_, piece) in enumerate(tokens):
        place += len(piece)
        ends[place] = k
    return ends


def plain_report(rows):
    bytewise = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    bytewise.encode_special_tokens = True
    pieces, to_byte = sentencepiece.SentencePieceProcessor(model_proto=piece_model()), byte_characters()
    as_bytes = lambda i: (bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
                          else pieces.id_to_piece(i).replace("▁", " ").encode())
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = [(i, bytes(to_byte[c] for c in bytewise.id_to_token(i)))
             for i in (bytewise.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = [(i, as_bytes(i)) for i in (pieces.encode(text) if text else [])]
        if any(b"".join(piece for _, piece in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        ends_a, ends_b, groups, links, i, j = _ends(a), _ends(b), [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a[end], ends_b[end]
            groups.append("|".join(",".join(str(t) for t, _ in side) for side in (a[i:x + 1], b[j:y + 1])))
            links.append((a[x][0], b[y][0]))
            i, j = x + 1, y + 1
        counts.update(links)
        found.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return Counter((doc_id, a, b, groups, len(links), sum(counts[l] == best[l[1]] for l in links), sum(counts[l] for l in links), digest)
                   for doc_id, a, b, groups, links, digest in found)


@pytest.fixture(scope="module")
def rows():
    # Texts with the names of special tokens, and with characters that a tokenizer might change.
    return odd_documents() + [(400, "<|endoftext|> <s> <0x41> ▁ a"), (401, " lead  two   three "), (402, "ﬁ Å ①​﻿"), (403, " " * 3000)]


@pytest.mark.parametrize("frequent", [20, alignment.FREQUENT_PAIRS])
def test_report_equals_a_plain_loop(spark, rows, frequent):
    got = alignment.alignment_report(table(spark, rows), tokenizer_definition(), piece_model(), frequent)
    assert Counter(map(tuple, got.collect())) == plain_report(rows)


def test_empty_table(spark, rows):
    assert alignment.alignment_report(table(spark, rows).limit(0), tokenizer_definition(), piece_model()).count() == 0
