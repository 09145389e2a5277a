"""The token index gives back every id, and finds tokens as a plain scan does."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from geoheat.llm.token_index import WaveletMatrix, indexed_documents, token_occurrences, write_index

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up for the test, with marks and spaces that are easy to split wrongly.
ROWS = [
    (7, "It's the end. Of, what?! 12 o'clock\n\n\tthe end.", "x"),
    (3, None, "x"),
    (5, "", None),
    (9, "a\x01b \x01 <|endoftext|> x<|startoftext|>  É́ Σς ΑΣ\x1c\x85b 東京", "y"),
    (1, "the " * 3000 + "q" * 3000, "y"),
    (None, "no id", "y"),
]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 5000])
def test_matrix_matches_plain_array(n):
    ids = np.random.default_rng(n).integers(0, 300, n).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    assert (matrix.access(np.arange(n)) == ids).all()
    for token in (0, 17, 299, 5000):
        assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, n // 3, n // 2) == (ids[n // 3 : n // 2] == token).sum()


def test_documents_read_back(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, part string")
    index = write_index(docs, str(tmp_path / "index"), TOKENIZER, shard_tokens=2000)
    plain, at, want = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text, _ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0])):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, indexed_documents(index).collect()), key=lambda r: r[1]) == want
    the = plain.encode("the", add_special_tokens=False).ids[0]
    found = token_occurrences(index, [the]).groupBy("doc_id").count().collect()
    assert {r[0]: r[1] for r in found} == {1: 3000, 7: 2}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert indexed_documents(write_index(docs, str(tmp_path / "index"), TOKENIZER)).count() == 0
