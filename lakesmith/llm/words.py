"""Words and word shingles of whole texts, worked out on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of characters other than ASCII white space (space, and tab to carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a slice holds about 4 MB of ``column``, or a single longer row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + _CHUNK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and one 64-bit hash per word in text order; A-Z count as a-z, null as no text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty string
    counts = np.bincount(pc.filter(parent, real).to_numpy(), minlength=len(texts))
    coded = pc.filter(words, real).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return counts, hashes[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.uint64)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles per text, and their hashes; a text of fewer words has its whole sequence as one."""
    counts, hashes = word_hashes(texts)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.cumsum(counts)
    first = np.arange(per_text.sum()) + np.repeat(ends - counts - np.cumsum(per_text) + per_text, per_text)
    end = np.repeat(ends, per_text)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    out = np.zeros(len(first), np.uint64)
    for i in range(width):
        out = mix((out + _GOLDEN) ^ np.where(first + i < end, padded[first + i], np.uint64(0)))
    return per_text, out


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    per_text, hashes = shingles(texts, width)
    return [np.unique(x) for x in np.split(hashes, np.cumsum(per_text)[:-1])] if len(texts) else []
