"""Byte-level BPE encoding and decoding of text columns.

A vocabulary file in the ``tokenizers`` JSON format (byte-level, without
normaliser) gives the merges. Texts are split into short words by the standard
byte-level rule, and each different word is merged over a contiguous array: its
parts, and the rank of every adjacent pair. The lowest rank is found by a scan,
one boundary is deleted and the two neighbouring ranks are looked up again.
Words repeat, so each worker keeps those it has encoded.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of encoded words that a worker keeps before it starts afresh, and the
#: longest word in bytes that is kept and merged by scanning.
KEPT_BYTES, SCANNED_BYTES = 48_000_000, 200

#: What Python needs for a kept word besides its bytes and ids.
_ENTRY_BYTES = 150

#: Endings that the split rule cuts off after an apostrophe.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

_NO_MERGE = 1 << 62
_END, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_AFTER_TEXT = 0x110000


@lru_cache(maxsize=1)
def sign_classes() -> np.ndarray:
    """Letter, number, white space or other sign, for every code point and for
    the mark after a text."""
    classes = np.full(_AFTER_TEXT + 1, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, _AFTER_TEXT)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.findall(pattern, every):
            classes[[ord(c) for c in run]] = kind
    classes[_AFTER_TEXT] = _END
    return classes


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of ``texts`` as one binary array, and how many each text has.

    The rule is that of byte-level BPE: runs of letters, of numbers or of other
    signs, each with one space before it; contractions on their own; of other
    white space, the last sign before a word stands alone.
    """
    joined = "".join(texts)
    code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    code = np.concatenate((np.insert(code, ends, _AFTER_TEXT), np.full(3, _AFTER_TEXT, np.uint32)))
    kind = sign_classes()[code]
    start = np.concatenate(([True], kind[1:] != kind[:-1]))
    last_space = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & (kind[1:] != _END))
    start[last_space] = True
    start[last_space[code[last_space] == ord(" ")] + 1] = False
    quote = np.flatnonzero((code == ord("'")) & start)
    for ending in CONTRACTIONS:
        found = quote
        for k, sign in enumerate(ending, 1):
            found = found[code[found + k] == ord(sign)]
        for k in range(1, len(ending) + 1):
            start[found + k] = False
        start[found + len(ending) + 1] = True
    start &= kind != _END
    size = 1 + (code >= 0x80).astype(np.int8) + (code >= 0x800) + (code >= 0x10000)
    size[kind == _END] = 0
    byte_at = np.cumsum(size, dtype=np.int64) - size
    at = np.append(byte_at[start], len(data := joined.encode()))
    words = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    so_far = np.concatenate(([0], np.cumsum(start)))
    return words, np.diff(so_far[np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))])


def byte_symbols() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Words(dict):
    """Token ids (as int32 bytes) by word, encoded at first sight."""

    def __init__(self, byte_ids: list[int], merges: dict[int, int]):
        super().__init__()
        self.byte_ids, self.merges, self.kept = byte_ids, merges, 0

    def __missing__(self, word: bytes) -> bytes:
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SCANNED_BYTES:
            return np.array(self.merge_long(parts), np.int32).tobytes()
        ids = np.array(self.merge(parts), np.int32).tobytes()
        if self.kept > KEPT_BYTES:
            self.clear()
            self.kept = 0
        self[word] = ids
        self.kept += len(word) + len(ids) + _ENTRY_BYTES
        return ids

    def merge(self, parts: list[int]) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        rank = self.merges.get
        ranks = [rank(a << 32 | b, _NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != _NO_MERGE:
            i = ranks.index(low)
            parts[i] = low & 0xFFFFFFFF
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | parts[i], _NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << 32 | parts[i + 1], _NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order for a word of any length: the
        pairs wait in a heap, so the time grows as n log n."""
        rank, end = self.merges.get, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i in range(end - 1) if (r := rank(parts[i] << 32 | parts[i + 1], _NO_MERGE)) != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            low, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= end or rank(parts[i] << 32 | parts[j], _NO_MERGE) != low:
                continue
            parts[i], parts[j], after[i] = low & 0xFFFFFFFF, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end:
                    new = rank(parts[left] << 32 | parts[after[left]], _NO_MERGE)
                    if new != _NO_MERGE:
                        heapq.heappush(heap, (new, left))
        return [p for p in parts if p >= 0]


class Vocabulary:
    """Merges, special tokens and token bytes of a vocabulary file's text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, symbols = spec["model"], byte_symbols()
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normaliser are supported")
        ids = model["vocab"]
        merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            merges[ids[a] << 32 | ids[b]] = rank << 32 | ids[a + b]
        by_byte = {b: ids[c] for c, b in symbols.items()}
        self.words = Words([by_byte[b] for b in range(256)], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {i: bytes(symbols[c] for c in token) for token, i in ids.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.spelling = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        longest = sorted(self.special, key=len, reverse=True)
        self.split = re.compile("(" + "|".join(map(re.escape, longest)) + ")") if longest else None

    def parts(self, texts: list[str]) -> tuple[list[str], list[int], list[tuple[int, str]]]:
        """``texts`` cut at special tokens: the parts (empty where a special
        token stood), the text that each is from, and the special tokens by
        place."""
        pieces, owner, special = [], [], []
        for i, text in enumerate(texts):
            parts = self.split.split(text) if self.split and any(s in text for s in self.special) else [text]
            for k, part in enumerate(parts):  # every second part is a special token
                pieces.append("" if k % 2 else part)
                owner.append(i)
                if k % 2:
                    special.append((len(pieces) - 1, part))
        return pieces, owner, special

    def cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """All words of ``texts``, special tokens among them, in the order of
        the texts, and how many each text has."""
        pieces, owner, special = self.parts(texts)
        words, n_words = split_words(pieces)
        counts = np.bincount(owner, n_words, len(texts)).astype(np.int64)
        if special:
            at = np.concatenate(([0], np.cumsum(n_words)))[[place for place, _ in special]]
            order = np.insert(np.arange(len(words)), at, len(words) + np.arange(len(special)))
            words = pa.concat_arrays([words, pa.array([s.encode() for _, s in special], pa.large_binary())]).take(pa.array(order))
            counts += np.bincount([owner[place] for place, _ in special], minlength=len(texts))
        return words, counts

    def pieces(self, word: bytes) -> int:
        """How many tokens a word has; a special token is one."""
        if word.decode("utf-8", "replace") in self.special:
            return 1
        parts = [self.words.byte_ids[b] for b in word]
        return len(self.words.merge(parts) if len(parts) <= SCANNED_BYTES else self.words.merge_long(parts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        pieces, owner, special = self.parts(texts)
        words, n_words = split_words(pieces)
        coded = words.dictionary_encode()
        known = [self.words[w] for w in coded.dictionary.to_pylist()]
        ids = np.frombuffer(b"".join(known), np.int32)
        size = np.array([len(k) // 4 for k in known], np.int64)
        used = coded.indices.to_numpy()
        lengths = size[used]
        ends = np.cumsum(lengths)
        out = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(size) - size)[used] - ends + lengths, lengths)]
        at = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(n_words)))]
        counts = np.diff(at)
        if special:
            out = np.insert(out, [at[p] for p, _ in special], [self.special[token] for _, token in special])
            counts[[p for p, _ in special]] = 1
        return out, np.bincount(owner, counts, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    """One vocabulary per worker process."""
    return Vocabulary(source)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read where the job is planned, so that
    executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def portions(texts: pa.Array, size: int = 500_000) -> Iterator[list[str]]:
    """``texts`` in lists of about ``size`` characters, to bound memory."""
    part, length = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        length += len(part[-1])
        if length >= size:
            yield part
            part, length = [], 0
    if part:
        yield part


def encode_texts(texts: pa.Array, source: str) -> pa.ListArray:
    """The token ids of each text."""
    model, found = vocabulary(source), [(np.empty(0, np.int32), np.zeros(1, np.int64))]
    for part in portions(texts):
        found.append(model.encode(part))
    ends = np.cumsum(np.concatenate([n for _, n in found]), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([ids for ids, _ in found])))


def decode_ids(lists: pa.ListArray, source: str) -> pa.Array:
    """The text that each list of token ids spells."""
    pieces = vocabulary(source).spelling.take(lists.flatten())
    ends = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
    _, at, data = pieces.buffers()
    at = np.frombuffer(at, np.int64)[pieces.offset : pieces.offset + len(pieces) + 1][ends.astype(np.int64)]
    data = memoryview(data) if data is not None else b""
    return pa.array([bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(at, at[1:])], pa.string())


def encode(text: Column, source: str) -> Column:
    """Token ids (array of int) of each whole text; NULL and the empty text
    have none. Special tokens that a text spells out become their own ids."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, source)

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, source: str) -> Column:
    """The text that token ids spell; NULL counts as no ids. Bytes that are not
    valid UTF-8, as in a cut sequence of ids, become replacement characters."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, source)

    return decoded(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, source: str) -> Column:
    """``ids`` as by ``encode`` and the ``text`` that ``decode`` makes of them,
    in one pass: one worker a core, with one vocabulary, does both."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def coded(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, source)
        return pa.StructArray.from_arrays([ids, decode_ids(ids, source)], ["ids", "text"])

    return coded(F.coalesce(text, F.lit("")))
