"""Token ids of whole texts, many rows at a time.

``WordEncoder`` serves vocabularies that drop white space and treat the words of
a text apart: each different word is encoded once by the ``tokenizers`` library
and the ids are put back together with array operations, which equals encoding
each text as a whole. ``ByteEncoder`` serves byte-level vocabularies.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tablekit.llm.words import SPACE, text_buffer

_MARK = "\x01"  # stands between words that are encoded together
_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES | 0x20, range(0x61, 0x7B))  # A-Z and a-z
_SIGN = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER & ~np.isin(_BYTES, range(0x30, 0x3A))  # ASCII punctuation


class WordEncoder:
    """Encodes text columns with a vocabulary file of the ``tokenizers`` library.

    Names of special tokens inside a text are ordinary text. Where the vocabulary parts
    letters from punctuation, so does this class, as fewer different pieces are then left to
    encode. At most ``remembered`` of them are kept from one call to the next; when there
    are more, those seen only once are forgotten.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        alone = self._plain("word")
        if self._plain(" word\n") != alone or self._plain("word word") != alone * 2:
            raise ValueError(f"{path} does not treat the words of a text apart")
        self._ignores_case = self._plain("WORD") == alone
        self._parts_signs = all(self._plain(f"a{x}b") == self._plain(f"a {x} b") for x in map(chr, np.flatnonzero(_SIGN)) if x != "'")
        self._mark = self._plain(_MARK)
        self._remembered = remembered
        self._forget_all()

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget_all(self) -> None:
        self._number: dict[str, int] = {}
        self._ids = np.zeros(1 << 20, dtype=np.uint32)
        self._starts = np.zeros(1 << 18, dtype=np.int64)  # one more than words
        self._seen = np.zeros(1 << 18, dtype=np.int64)

    def _forget_rare(self) -> None:
        """Keep what was seen more than once since it was last weighed, at most half."""
        words, seen = list(self._number), self._seen[:len(self._number)]
        common = np.flatnonzero(seen > 1)
        common = common[np.argsort(-seen[common], kind="stable")[:self._remembered // 2]]
        ids, starts = self._ids, self._starts
        self._forget_all()
        self._store([words[i] for i in common.tolist()], *_taken(ids, starts[common], starts[common + 1] - starts[common]))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after another, and the number for each word."""
        joined = self._tokenizer.encode_batch_fast([f" {_MARK} ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, dtype=np.uint32)
        marks = np.flatnonzero(ids == self._mark[0]) if len(self._mark) == 1 else []
        if len(marks) == len(words) - 1:
            bounds = np.concatenate([[-1], marks, [len(ids)]])
            return np.delete(ids, marks), np.diff(bounds) - 1
        found = [self._plain(x) for x in words]  # a word holds the mark itself
        return np.array([i for x in found for i in x], dtype=np.uint32), np.array([len(x) for x in found])

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), 5000):
            some = words[at:at + 5000]
            ids, lengths = self._encode_words(some)
            self._store(some, ids, np.concatenate([[0], np.cumsum(lengths)]))

    def _store(self, words: list[str], ids: np.ndarray, bounds: np.ndarray) -> None:
        known = len(self._number)
        ends = self._starts[known] + bounds
        while len(self._starts) <= known + len(words):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._seen = np.concatenate([self._seen, np.zeros_like(self._seen)])
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[ends[0]:ends[-1]] = ids
        self._starts[known:known + len(words) + 1] = ends
        self._number.update(zip(words, range(known, known + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows, one after another, and each row's bounds in them."""
        data, rows = text_buffer(texts)
        space = SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        begins[rows[:-1][np.diff(rows) > 0]] = True
        begins &= ~space
        if self._parts_signs:
            letter, sign = _LETTER[data], _SIGN[data]
            begins[1:] |= letter[:-1] & sign[1:]
            begins[1:] |= sign[:-1] & letter[1:] & (data[:-1] != 0x27)  # an apostrophe may belong to what follows
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        letters = data[~space]
        if self._ignores_case:
            # A letter before a combining mark is left alone: the two may be one character.
            upper = (letters >= 0x41) & (letters <= 0x5A)
            upper[:-1] &= letters[1:] < 0x80
            letters = letters | (upper.view(np.uint8) << 5)
        bounds = np.append((np.cumsum(~space) - 1)[starts], len(letters))
        words = pa.Array.from_buffers(pa.large_string(), len(starts),
                                      [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self._number) + len(distinct) > self._remembered:
            self._forget_rare()
        if unknown := [x for x in distinct if x not in self._number]:
            self._learn(unknown)
        number = np.fromiter(map(self._number.__getitem__, distinct), np.int64, len(distinct))
        self._seen[number] += np.bincount(words.indices.to_numpy(), minlength=len(number))
        number = number[words.indices.to_numpy()]
        ids, ends = _taken(self._ids, self._starts[number], self._starts[number + 1] - self._starts[number])
        return ids, ends[np.searchsorted(starts, rows)]


def _taken(ids: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``ids``, one after another, and their bounds."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])], ends


#: How the byte-level vocabularies cut a text before they merge bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class ByteEncoder:
    """Encodes text columns with a byte-level vocabulary given as a rank file
    (``tiktoken``). The ids equal those of the same vocabulary in the
    ``tokenizers`` library, in a fraction of the time. A text that ``tiktoken`` cannot cut,
    as for a very long run of white space, goes to that library, which reads the
    vocabulary from the ``.json`` file beside the rank file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._whole = os.path.splitext(path)[0] + ".json"
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN,
                                           mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows, one after another, and each row's bounds in them."""
        found = [self._one(x or "") for x in texts.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        return ids, bounds

    def _one(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except BaseException as error:  # the library's panics are no ordinary exceptions
            if isinstance(error, (KeyboardInterrupt, SystemExit, GeneratorExit, MemoryError)):
                raise
        return np.array(_whole_tokenizer(self._whole).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def _whole_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=2)
def encoder(kind: type, path: str):
    """An encoder that the Python worker keeps from task to task."""
    return kind(path)
