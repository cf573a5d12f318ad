"""Encodes texts with a vocabulary of lower-case words and word pieces, equal to the ``tokenizers`` library.

White space always ends a word there, so a batch of texts is cut at spaces, each distinct word is encoded
once, and the ids are then laid out in the order of the texts. Plain words are merged in one call and not
remembered, since text keeps bringing new ones; all other parts go to the general encoder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.llm.bpe import WORD_END, Encoder

TEXT_AT_ONCE = 1 << 22  # bytes of text cut at a time; a longer text is cut alone
LETTER = r"[a-z\x{df}-\x{f6}\x{f8}-\x{ff}]"
MARK = "[!-&(-/:;=?@]"  # no apostrophes, which may start a word, and none that special tokens hold


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all items of runs that start at ``starts``, run after run."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    def __init__(self, path: str):
        self.general = Encoder(path)

    def _distinct(self, parts: pa.Array, end_id: int) -> tuple[pa.Array, np.ndarray]:
        """Packed ids of distinct parts of text, ``end_id`` last, and where among them each part's are."""
        latin = self.general.latin
        plain = pc.match_substring_regex(parts, f"^{LETTER}+$")
        words = parts.filter(plain).cast(pa.string())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), WORD_END)[0].as_py()
        ranks = np.array(latin.merges.encode_ordinary(joined + WORD_END if joined else ""), "int64")
        others = list(self.general.encode(parts.filter(pc.invert(plain)).to_pylist()))
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, len(words) + np.cumsum(~plain) - 1)
        others = others[:len(parts) - len(words)]
        bounds = np.concatenate([[0], np.flatnonzero(latin.ends[ranks]) + 1, len(ranks) + np.cumsum([*map(len, others), 1])])
        ids = np.concatenate([latin.id_of[ranks], *others, np.array([end_id], "<u4")])
        return pa.Array.from_buffers(pa.large_binary(), len(parts) + 1, [None, pa.py_buffer(bounds.astype("int64") * 4), pa.py_buffer(ids)]), place

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text's followed by ``end_id``, and the bounds of the texts among them."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        special = pc.match_substring_regex(texts, self.general.special.pattern, ignore_case=True)
        texts = pc.if_else(special, texts, pc.ascii_lower(texts))  # special tokens hold for one case only
        split = pc.split_pattern(pc.replace_substring_regex(texts, f"({LETTER})({MARK}+) ", r"\1 \2 "), " ")
        parts = split.flatten().dictionary_encode()
        ids, place = self._distinct(parts.dictionary, end_id)
        ends = split.offsets.to_numpy()[1:]
        laid_out = ids.take(pa.array(np.insert(place[parts.indices.to_numpy()], ends, len(place))))
        bounds = np.frombuffer(laid_out.buffers()[1], "int64", len(laid_out) + 1)[np.append(0, ends + np.arange(1, len(ends) + 1))] // 4
        return np.frombuffer(laid_out.buffers()[2] or b"", "<u4", bounds[-1]), bounds


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Stretches of a column of about ``TEXT_AT_ONCE`` bytes."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + TEXT_AT_ONCE, "right")))
        yield texts[first:last]
        first = last


def packed_ids(batches: Iterator[pa.Array], tokenizer_path: str, end_id: int) -> Iterator[pa.Array]:
    """Packed ids of the texts in each batch, which is let go before the next one is taken.

    Worker processes outlive their tasks, so memory that is no longer used goes back to the system.
    """
    for batch in batches:
        for texts in in_parts(batch):
            ids, bounds = word_encoder(tokenizer_path).encode(texts, end_id)
            yield pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((bounds * 4).astype("int32")),
                                                                  pa.py_buffer(ids.astype("<u4"))])
        batch = texts = ids = bounds = None
        pa.default_memory_pool().release_unused()


def packed_column(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Token ids as binary, little-endian unsigned 32-bit numbers, with ``end_id`` after them.

    Null and empty texts give ``end_id`` alone. The tokenizer's vocabulary must mark where a word ends.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from packed_ids(batches, tokenizer_path, end_id)

    return encode(text)
