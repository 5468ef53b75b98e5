"""Byte-pair encoding against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe
from marketlens.llm.queries import TOKENIZER, tokenizer_definition
from tests.llm.rows import odd_documents, table


@pytest.fixture(scope="module")
def reference():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    found.no_truncation()
    found.no_padding()
    return found


def test_random_texts_encode_alike_and_round_trip(reference):
    own, draw = bpe.BytePairEncoder(tokenizer_definition()), random.Random(1)
    alphabets = ["abcdefgh ", " \t\n\r\x0b\x0c\x1c\x85\xa0 ​ a1.", "aaaab", "'stremvd ll", "0123 ²½Ⅷ٣", "éüßñÇ", "日本語 한국", "😀👍🏽á̀"]
    for _ in range(4000):
        text = "".join(draw.choices(draw.choice(alphabets), k=draw.randint(0, 40))) + "<|endoftext|>x" * (draw.random() < 0.1)
        ids = own.encode(text).tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_report_on_odd_rows(spark, reference):
    rows = odd_documents()
    got = bpe.round_trip_report(table(spark, rows), tokenizer_definition()).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.BytePairEncoder(tokenizer_definition().replace('"add_prefix_space":false', '"add_prefix_space":true').replace(
            '"add_prefix_space": false', '"add_prefix_space": true'))
