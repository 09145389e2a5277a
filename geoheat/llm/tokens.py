"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library.

For tokenizers that drop white space and part letters from punctuation, a text's ids
are the ids of its words and their full stops and commas one after another, so each
distinct word is encoded once and then looked up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words kept per Python worker before the memory of words starts anew.
REMEMBERED_WORDS = 1_000_000
#: Words longer than this are encoded but not remembered.
REMEMBERED_LENGTH = 64
#: Characters of text encoded at a time.
SLICE_CHARS = 4_000_000
_MARK = "\x01"


class WordEncoder:
    """Encodes texts as ids; white space and punctuation must end words, and white space carry no ids."""

    _shared: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder of this Python worker, which outlives a task."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words as bytes: many words to a call, told apart by a mark that none holds."""
        found: dict[str, bytes] = {}
        plain = [w for w in words if _MARK not in w] if len(self.mark) == 1 else []
        for at in range(0, len(plain), 500):
            some = plain[at : at + 500]
            text = f" {_MARK} ".join(some)
            coded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            ids = np.array(coded.ids, np.uint32)
            ends = 4 * np.append(np.flatnonzero(ids == self.mark[0]), len(ids))
            data, start = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist(), strict=True):
                found[word] = data[start:end]
                start = end + 4
        for word in words:
            if word not in found:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                found[word] = np.array(ids, np.uint32).tobytes()
        if len(self.known) + len(found) > REMEMBERED_WORDS:
            self.known = {}
        self.known.update((w, x) for w, x in found.items() if len(w) <= REMEMBERED_LENGTH)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        texts = pc.ascii_lower(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "))
        texts = pc.replace_substring_regex(texts, r"(\pL)([.,]) ", r"\1 \2 ")
        words = pc.split_pattern(texts, " ")
        ends = np.asarray(words.offsets).astype(np.int64)
        ends -= ends[0]
        coded = words.flatten().dictionary_encode()
        distinct, of = coded.dictionary.to_pylist(), np.asarray(coded.indices)
        known = self.known
        new = self._learn([w for w in distinct if w not in known])
        found = [new[w] if w in new else known[w] for w in distinct]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        start, lengths = np.cumsum(size) - size, size[of]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.repeat(start[of] - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, np.diff(upto[ends])


def slices(texts: pa.Array, chars: int = SLICE_CHARS):
    """Row ranges of the array that hold about ``chars`` bytes of text each, one row at least."""
    sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + chars, "right")))
        yield start, end
        start = end
