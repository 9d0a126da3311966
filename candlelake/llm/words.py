"""Words of whole texts, as Spark expressions and as NumPy arrays over Arrow columns.

A word is a run of characters other than the space and the controls 0x09 to 0x0D. All of these
separators are single bytes in UTF-8, so words can be found on the bytes of a column at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def folding_table(kept: str) -> bytes:
    """For ``bytes.translate``: A-Z become a-z, and ASCII characters not in `kept` become spaces."""
    folded = (chr(code).lower() for code in range(128))
    return bytes(ord(letter) if letter in kept else 32 for letter in folded) + bytes(range(128, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to a value that is computed once, however often `body` names it."""
    return F.element_at(F.transform(F.array(value), lambda x: body(x)), 1)


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SEPARATORS)))


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def shingle_hashes(words: Column, width: int = 5) -> Column:
    """A 64-bit hash of every run of `width` words; of the whole sequence when it is shorter."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - (width - 1)),
        lambda i: F.xxhash64(*[F.element_at(words, (i + k).cast("int")) for k in range(width)]),
    )
    return (
        F.when(F.size(words) >= width, runs)
        .when(F.size(words) > 0, F.array(F.xxhash64(words)))
        .otherwise(F.array().cast("array<bigint>"))
    )


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds a few MB of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def scrambled(values: np.ndarray) -> np.ndarray:
    """64-bit values mixed so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), base)]), dtype=np.uint64)


@dataclass
class Words:
    """Words of a column of texts: `first[d]:first[d + 1]` are those of text `d`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = ~(((data - np.uint8(9)) <= 4) | (data == 32))
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(opens)
        return cls(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with `fold_case`, A-Z count as a-z."""
        data = self.data
        if fold_case:
            data = np.where((data - np.uint8(65)) < 26, data + np.uint8(32), data)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(STEP, len(data)), out=sums[1:])
        shift = powers(UNSTEP, len(data) + 1)
        return scrambled((sums[self.ends] - sums[self.starts]) * shift[self.starts])


def runs(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of the `width` words from each position on (across texts too: mask those)."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    mixed = hashes ^ np.uint64(seed)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * STEP + mixed[k : k + len(total)]
    return scrambled(total)
