"""Working on many texts at once as flat arrays with offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of whole texts of about ``limit`` bytes: (first row, texts as UTF-8).

    NULL counts as empty. A text longer than the limit is a run of its own.
    """
    held, size, first = [], 0, 0
    for row, text in enumerate(texts.cast(pa.binary())):
        value = text.as_py() or b""
        if held and size + len(value) > limit:
            yield first, held
            held, size, first = [], 0, row
        held.append(value)
        size += len(value)
    if held:
        yield first, held


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``flat[start:start + length]`` over all runs."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def distinct_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(distinct words, place of every word among them, words of each text).

    Words are what stands between spaces and line feeds, so each text has one at least.
    """
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        own = text.replace(b"\n", b" ").split(b" ")
        counts[row] = len(own)
        words += own
    place = {word: at for at, word in enumerate(dict.fromkeys(words))}
    return list(place), np.fromiter(map(place.__getitem__, words), np.int64, len(words)), counts


def encode_by_word(texts: list[bytes],
                   encode: Callable[[list[bytes]], list]) -> tuple[np.ndarray, np.ndarray]:
    """(all token ids, ids of each text), with every distinct word encoded once.

    This serves tokenizers that drop white space before they merge. ``encode`` gives the
    ids of each of a list of words.
    """
    words, at, counts = distinct_words(texts)
    ids = encode(words)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.concatenate([np.empty(0, np.int64), *ids]).astype(np.int32)
    sizes = np.add.reduceat(lengths[at], np.cumsum(counts) - counts)
    return gather(flat, (np.cumsum(lengths) - lengths)[at], lengths[at]), sizes
