"""Periodic runs of words: stretches that repeat themselves at once, and texts without the repeats.

Squares are caught while a text grows. Whenever a block of 2^k words is complete, a catcher
watches the words appended after it for the block's return within 2^k to 2^(k+1) words.
Each return starts two comparisons, one that advances with every further word and one that
goes back from the block; where they stop, the repeats have merged into a run that neither
neighbouring word extends. The catchers of one size work in step over a whole slice of the
corpus, so that appending a word is one array operation for all of them.

A run of period p holds three periods at least, so some complete block of the size for p
lies in it and returns. Blocks are compared by 64-bit hashes, words exactly.

Defined results: words stand between ASCII white space; a NULL or blank text has no runs and
collapses to an empty text; repeated rows are returned as often as they occur; other columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.ragged import slices
from riskloom.llm.workers import map_batches

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Runs of the least length hold a complete block of this many words that returns.
FIRST_BLOCK = 8

RUNS = "array<struct<start: long, length: long, period: long>>"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    both = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(0x632BE59BD9B4E019))
    both ^= both >> np.uint64(29)
    both *= np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


def _merged(words: np.ndarray, block: np.ndarray, gap: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(start, end, period) of the stretches around blocks that return after ``gap`` words."""
    order = np.lexsort((block, gap))
    block, gap = block[order], gap[order]
    first = np.flatnonzero(np.r_[True, (np.diff(block) != size) | (np.diff(gap) != 0)])
    start, gap = block[first], gap[first]
    end = block[np.r_[first[1:], len(block)] - 1] + size
    alive = np.arange(len(start))
    while len(alive := alive[words[end[alive]] == words[end[alive] + gap[alive]]]):
        end[alive] += 1
    alive = np.flatnonzero(start > 0)
    while len(alive := alive[words[start[alive] - 1] == words[start[alive] - 1 + gap[alive]]]):
        start[alive] -= 1
        alive = alive[start[alive] > 0]
    return start, end + gap, gap


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run, by start and period.

    ``words`` holds the numbers of the words of several texts, a number that occurs nowhere
    else after each; no text has more than ``longest`` words.
    """
    found, size, total = [], 1, len(words)
    hashes = _joined(words.astype(np.uint64), words.astype(np.uint64))
    while LEAST_PERIODS * size <= longest:
        if size >= FIRST_BLOCK:
            least = 1 if size == FIRST_BLOCK else size
            blocks = hashes[::size]
            ahead = np.concatenate([hashes[least:], np.zeros(3 * size, np.uint64)])
            returns = sliding_window_view(ahead, 2 * size - least)[::size][:len(blocks)]
            block, gap = np.nonzero(returns == blocks[:len(returns), None])
            if len(block):
                # The last words compare with an end that equals nothing.
                padded = np.concatenate([words, -1 - total - np.arange(2 * size + 1)])
                found.append(_merged(padded, block * size, gap + least, size))
        hashes = _joined(hashes[:-size], hashes[size:])
        size *= 2
    if not found:
        return (np.empty(0, np.int64),) * 3
    start, end, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A stretch that repeats every p words also does so every 2p: the smallest period counts.
    own = np.r_[True, (np.diff(start) != 0) | (np.diff(end) != 0)]
    own &= end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[own], end[own], period[own]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of_texts(texts: list[bytes]) -> tuple[pa.ListArray, pa.Array]:
    """The runs of each text, and each text without the repeats."""
    split = [text.split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    number: dict[bytes, int] = {}
    words = np.full(int(counts.sum()) + len(texts), -1)
    first = np.cumsum(counts + 1) - counts - 1
    for own, at in zip(split, first.tolist()):
        words[at:at + len(own)] = [number.setdefault(word, len(number)) for word in own]
    words[first + counts] = -1 - np.arange(len(texts))
    start, end, period = find_runs(words, int(counts.max(initial=0)))
    text = np.searchsorted(first, start, "right") - 1
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    repeated = np.cumsum(repeats) > 0
    for row in np.unique(text).tolist():
        gone = repeated[first[row]:first[row] + counts[row]]
        split[row] = [word for word, drop in zip(split[row], gone.tolist()) if not drop]
    runs = pa.StructArray.from_arrays(
        [pa.array(start - first[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    ends = np.cumsum([0, *np.bincount(text, minlength=len(texts))])
    return (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
            pa.array([b" ".join(own) for own in split], pa.binary()).cast(pa.string()))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every document.

    ``runs`` holds the first word, the words and the period of every run, by start and
    period; ``collapsed`` is the text with one period left of each run, joined by spaces.
    """

    def catch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), *_runs_of_texts(texts)],
                                      names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, catch, f"id {rows.schema['id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of what is left."""
    # Runs are in order, so the first of equals stays.
    top = F.expr("""aggregate(runs, runs[0], (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best))""")
    found = periodic_runs(docs).withColumn("top", F.when(F.size("runs") > 0, top))
    listed = F.transform("runs", lambda run: F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]))
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
