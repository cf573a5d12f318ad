"""Byte-pair encoding and decoding of whole texts, equal to the ``tokenizers`` library.

A text is cut before every space: both splitters in use restart there, so each
cut part can be encoded alone and its ids remembered. Parts that hold no break
for thousands of characters are encoded by tree concatenation: leaves in
parallel, then neighbours joined by re-encoding a growing window around the join
until its first and last tokens equal those already there. In byte-pair encoding
a sequence whose adjacent pairs all occur in right encodings is itself right, so
that agreement makes the joined sequence exact.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LONG_PART = 4096  # characters without a space from which a part is encoded as a tree
LEAF = 1024  # characters per leaf of that tree
REMEMBERED = 500_000  # encoded parts kept per worker process
ROWS_AT_ONCE = 256
TEXT_AT_ONCE = 1 << 20  # characters split at a time, so that memory stays flat
CLOSED = re.compile(r"([A-Za-z\xdf-\xf6\xf8-\xff\xc0-\xd6\xd8-\xde]+)([.,]?)\Z")
PLAIN = re.compile(r"[\n!-~\xa1-\u017f]*")  # Latin letters and marks, read alike by every splitter


def join_encodings(left: list, right: list, encode) -> list:
    """The encoding of two neighbouring stretches of unsplit text from their own encodings.

    Encodings are lists of ``(id, characters)``; ``encode`` turns characters into one.
    """
    size = 4
    while True:
        i, j = min(size, len(left)), min(size, len(right))
        window = encode("".join(t for _, t in left[len(left) - i:] + right[:j]))
        left_holds = i == len(left) or window[0] == left[-i]
        right_holds = j == len(right) or window[-1] == right[j - 1]
        if left_holds and right_holds:
            return left[:len(left) - i] + window + right[j:]
        size *= 2


def encode_unsplit(text: str, raw: Tokenizer, leaf: int = LEAF) -> list[int]:
    """Ids of a stretch that the splitter leaves whole; ``raw`` is the bare model."""
    def pairs(encoding):
        return [(i, text_) for i, text_ in zip(encoding.ids, encoding.tokens)]

    parts = [pairs(e) for e in raw.encode_batch([text[i:i + leaf] for i in range(0, len(text), leaf)],
                                                add_special_tokens=False)]
    while len(parts) > 1:
        joined = [join_encodings(a, b, lambda t: pairs(raw.encode(t, add_special_tokens=False)))
                  for a, b in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(joined) * 2:]
    return [i for i, _ in parts[0]] if parts else []


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(shifted)}


WORD_END = "\ue000"  # stands for a vocabulary's end-of-word mark; no Latin text holds it
BYTE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[\d\xb2\xb3\xb9\xbc-\xbe]|(?:[^\s\w]|_)+")


class LatinMerges:
    """The merges of a tokenizer file, for parts of Latin letters, in one call for many parts.

    The library spends most of its time around a part, not in its merges, and text
    keeps bringing new words.
    """

    def __init__(self, spec: dict):
        model, alphabet = spec["model"], byte_alphabet()
        mark = model["end_of_word_suffix"] or ""
        self.marked = bool(mark)
        end = WORD_END.encode()

        def raw(token: str) -> bytes:
            whole = mark and token.endswith(mark)
            return bytes(map(alphabet.__getitem__, token[:-len(mark)] if whole else token)) + end * bool(whole)

        first = [bytes([b]) for b in range(256)]
        if mark:  # the mark joins its letter before any merge
            first += [end[:2], end, *(bytes([b]) + end for b in range(256))]
        merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        ranks = {t: i for i, t in enumerate(dict.fromkeys(chain(first, map(raw, merged))))}
        ids = {raw(t): i for t, i in model["vocab"].items()}
        self.id_of = np.array([ids.get(t, 0) for t in ranks], "<u4")
        self.ends = np.array([t.endswith(end) for t in ranks])
        self.merges = tiktoken.Encoding("merges", pat_str=f"[^{WORD_END}]+{WORD_END}" if mark else BYTE_SPLIT,
                                        mergeable_ranks=ranks, special_tokens={})

    def encode(self, parts: list[str]) -> Iterator[bytes]:
        if not self.marked:
            for part in parts:
                yield self.id_of[self.merges.encode_ordinary(" " + part)].tobytes()
            return
        words = [WORD_SPLIT.findall(p.lower()) for p in parts]
        ranks = np.array(self.merges.encode_ordinary("".join(w + WORD_END for ws in words for w in ws)), int)
        word_ends = np.concatenate([[0], np.flatnonzero(self.ends[ranks]) + 1])
        part_ends = word_ends[np.cumsum([0, *map(len, words)])] * 4
        ids = self.id_of[ranks].tobytes()
        yield from (ids[a:b] for a, b in zip(part_ends[:-1].tolist(), part_ends[1:].tolist()))


class Encoder:
    """Encodes texts with one tokenizer file, remembering parts it has seen."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # a leading space belongs to the word after it, unless the tokenizer drops white space
        self.space = " " if spec["pre_tokenizer"]["type"] == "ByteLevel" else ""
        self.raw = Tokenizer(self.tokenizer.model) if self.space else None
        self.latin = LatinMerges(spec)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.seen: dict[str, bytes | None] = {}

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, parts: set[str]) -> None:
        """Encodes new parts; None marks one that white space may tie to the next."""
        if len(self.seen) + len(parts.difference(self.seen)) > REMEMBERED:
            self.seen.clear()
        latin, inflected = [], []
        if not self.space:  # capitals don't matter, and a closing mark is a token of its own
            new = parts.difference(self.seen)
            inflected = [(p, m[1].lower(), m[2]) for p in new if (m := CLOSED.match(p)) and (m[2] or not p.islower())]
            parts = new.difference(p for p, _, _ in inflected).union(*zip(*((w, mark) for _, w, mark in inflected)))
        for part in parts.difference(self.seen):
            if self.space and (not part or part[-1].isspace()):
                self.seen[part] = None
            elif PLAIN.fullmatch(part) and not self.special.search(part):
                latin.append(part)
            else:
                self.seen[part] = self._library(self.space + part)
        self.seen.update(zip(latin, self.latin.encode(latin)))
        self.seen.update((p, self.seen[word] + self.seen[mark]) for p, word, mark in inflected)

    def _long(self, text: str) -> bytes:
        """A text with a long stretch free of spaces."""
        if self.raw is None or self.special.search(text):
            return self._library(text)
        out: list[int] = []
        for is_long, pieces in groupby((p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)),
                                       key=lambda p: len(p) >= LONG_PART):
            if is_long:
                out.extend(chain.from_iterable(encode_unsplit(p, self.raw) for p in pieces))
            else:
                found = self.raw.encode_batch(list(pieces), add_special_tokens=False)
                out.extend(chain.from_iterable(e.ids for e in found))
        return np.array(out, "<u4").tobytes()

    def _some(self, texts: list[str]) -> Iterator[bytes]:
        split = [t.split(" ") for t in texts]
        start = 1 if self.space else 0  # the first part has no space before it
        distinct = set(chain.from_iterable(split))
        long = {p for p in distinct if len(p) >= LONG_PART}
        self._learn(distinct - long)
        for text, parts in zip(texts, split):
            if long and not long.isdisjoint(parts):
                yield self._long(text)
            elif not start:
                yield b"".join(map(self.seen.__getitem__, parts))
            else:
                found = list(map(self.seen.__getitem__, parts[1:]))
                if parts[0][-1:].isspace() or None in found:
                    yield self._library(text)  # tokens of a run of white space depend on what follows it
                else:
                    yield self._library(parts[0]) + b"".join(found)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text in turn (null: none)."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= TEXT_AT_ONCE:
                yield from (np.frombuffer(b, "<u4") for b in self._some(held))
                held, size = [], 0
        yield from (np.frombuffer(b, "<u4") for b in self._some(held))


class Decoder:
    """Turns ids of a byte-level tokenizer file back into text, special tokens included."""

    def __init__(self, path: str):
        tokenizer, alphabet = Tokenizer.from_file(path), byte_alphabet()
        added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.bytes_of = {i: bytes(map(alphabet.__getitem__, t))
                         for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.bytes_of |= {i: t.encode() for i, t in added.items()}

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One per worker process, so that remembered parts serve all its tasks."""
    return Encoder(path)


@lru_cache(maxsize=4)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def slices(series: pd.Series) -> Iterator[pd.Series]:
    """Parts of an Arrow batch whose results are sent on at once, so that they needn't all be held."""
    return (series.iloc[i:i + ROWS_AT_ONCE] for i in range(0, len(series), ROWS_AT_ONCE))


def encode_column(text: Column, tokenizer_path: str) -> Column:
    """``array<int>`` of token ids of a text column, equal to the library's encoding
    without added special tokens. Null and empty texts give no ids."""
    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            for part in slices(series):
                yield pd.Series([ids.astype("int32") for ids in encoder(tokenizer_path).encode(part)], dtype=object)

    return encode(text)


def decode_column(ids: Column, tokenizer_path: str) -> Column:
    """The text of an ``array<int>`` column of byte-level token ids (null: null)."""
    @F.pandas_udf("string")
    def decode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = decoder(tokenizer_path)
        for batch in series:
            for part in slices(batch):
                yield pd.Series([None if x is None else model.decode(x) for x in part], dtype=object)

    return decode(ids)
