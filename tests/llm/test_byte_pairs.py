"""Ids and decoded texts equal those of the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from geoheat.llm.byte_pairs import PairEncoder, decoded_documents, encoded_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    odd = [None, "", " ", "   ", "a  b", "a \n\n b\t", "<|endoftext|>", "x <|endoftext|>y<|endoftext|><|endoftext|> ", "don't WE'LL"]
    odd += ["aaaaaaaaaaaaaaaaaaa", "a" * 5000 + " " * 70, "é́ 字字 😀😀", "\x1c\x85 　x", "԰Ꟊ 𐵀𐵁 ࢏", "many words " * 9000]
    rng = random.Random(5)
    return odd + ["".join(rng.choices(" \n'sdtheanT19é.,!字 😀<|>", k=rng.randrange(80))) for _ in range(3000)]


def test_equals_the_library(path):
    library, encoder = Tokenizer.from_file(path), PairEncoder(path)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts()], add_special_tokens=False)]
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts())] == expected
    decoded = [encoder.decode(np.array(ids, "<u4").tobytes()) for ids in expected]
    assert decoded == [library.decode(ids, skip_special_tokens=False) for ids in expected]


def test_ids_that_split_a_character(path):
    library, encoder = Tokenizer.from_file(path), PairEncoder(path)
    ids = library.encode("字", add_special_tokens=False).ids[:1]
    assert encoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_documents(spark, path):
    rows = [(1, "Hello  world", 0), (1, "Hello  world", 0), (2, None, 0), (None, "x", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    coded = encoded_documents(documents, path)
    found = decoded_documents(coded, path).collect()
    assert [(r.doc_id, r.text) for r in found] == [(i, t or "") for i, t, _ in rows]
    assert all(4 * r.n_tokens == len(r.ids) for r in found)
    assert decoded_documents(encoded_documents(documents.limit(0), path), path).isEmpty()
