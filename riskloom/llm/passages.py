"""Removing byte passages that occur more than once, by sorting suffixes block by block.

A string of ``length`` bytes is repeated if it starts at two places of the corpus. Places are
dealt out into blocks by content: by the smallest hashed gram within the string, which equal
strings share, so neighbouring strings mostly travel together as one stretch of text. Each block
is sorted by itself, which bounds memory whatever the size of the corpus:

1. its suffixes are sorted into buckets by the first and last bytes of their string;
2. ties are resolved by the names of a difference-cover sample: any two places have, at one
   common distance of less than ``COVER`` bytes, positions that both belong to the sample, and the
   names there cover the bytes in between.

Names are 64-bit hashes. Defined results: NULL counts as empty; texts shorter than ``length`` stay
whole; matches never cross texts; equal texts repeat each other entirely; rows without an id stay
whole but are compared; other columns are ignored; ids should be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.ragged import slices
from riskloom.llm.workers import map_batches, ship_library
from riskloom.session import materialize

LENGTH = 200
GRAM = 16
#: Residues modulo COVER such that any two places differ from two of them by the same distance.
COVER, SAMPLE = 7, (0, 1, 3)
WORD = 8

PIECE_BYTES = 1_000_000
BLOCK_TEXT_BYTES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number."""
    count = len(data) - WORD + 1
    words = np.empty(count, np.uint64)
    for shift in range(min(WORD, count)):
        own = data[shift:shift + (len(data) - shift) // WORD * WORD].view("<u8")
        words[shift::WORD] = own[:len(words[shift::WORD])]
    return words


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    count = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)])
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(table, axis=1).reshape(-1)
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, end) of runs of neighbouring strings of ``length`` bytes with one anchor.

    A run covers the bytes from ``first`` up to ``end``.
    """
    words = _words(np.frombuffer(text, np.uint8))
    grams = _mix(words[:-WORD] + _mix(words[WORD:]))
    anchors = _sliding_minimum(grams, length - GRAM + 1)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return anchors[first], first, np.r_[first[1:], len(anchors)] + length - 1


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    powers[1:] = np.uint64(base)
    return np.multiply.accumulate(powers)


def repeated_places(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``places`` equal another one of them."""
    words = _words(data)
    ends = _mix(words[places] + _mix(words[places + length - WORD]))
    repeated = np.zeros(len(places), bool)
    order = np.argsort(ends)
    same = ends[order[1:]] == ends[order[:-1]]
    ties = order[np.r_[False, same] | np.r_[same, False]]
    if not len(ties):
        return repeated
    sums = np.r_[np.uint64(0), np.cumsum(_LETTERS[data] * _powers(_BASE, len(data)))]
    inverse = _powers(pow(_BASE, -1, 2**64), len(data))
    for distance in range(COVER):
        own = ties[np.isin((places[ties] + distance) % COVER, SAMPLE)]
        sample = places[own] + distance
        names = _mix((sums[sample + length - WORD] - sums[sample]) * inverse[sample]) + ends[own]
        order = np.argsort(names)
        same = names[order[1:]] == names[order[:-1]]
        repeated[own[order[np.r_[False, same] | np.r_[same, False]]]] = True
    return repeated


def _deal(length: int, blocks: int):
    """Cut texts into stretches and gather those of each block; of equal stretches the third and later ones
    are known to be repeated and travel without their bytes."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            for row, texts in slices(batch.column(1), PIECE_BYTES):
                held: dict[int, list] = {}
                seen: dict[bytes, int] = {}
                for at, text in enumerate(texts, row):
                    for offset in range(0, len(text) - length + 1, PIECE_BYTES):
                        piece = text[offset:offset + PIECE_BYTES + length - 1]
                        anchors, first, end = stretches(piece, length)
                        for block, start, stop in zip((anchors % np.uint64(blocks)).tolist(), first.tolist(), end.tolist()):
                            own = piece[start:stop]
                            seen[own] = copies = seen.get(own, 0) + 1
                            held.setdefault(block, []).append((at, offset + start, stop - start, own if copies < 3 else None))
                if held:
                    rows = [list(zip(*parts)) for parts in held.values()]
                    ids = batch.column(0).take(pa.array([at for parts in rows for at in parts[0]]))
                    ends = np.cumsum([0, *(len(parts[0]) for parts in rows)])
                    yield pa.record_batch({
                        "block": pa.array(list(held), pa.int64()),
                        "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids),
                        "starts": pa.array([parts[1] for parts in rows], pa.list_(pa.int64())),
                        "sizes": pa.array([parts[2] for parts in rows], pa.list_(pa.int32())),
                        "known": pa.array([[own is None for own in parts[3]] for parts in rows], pa.list_(pa.bool_())),
                        "data": pa.array([pack(b"".join(filter(None, parts[3]))) for parts in rows], pa.binary())})

    return deal


def _sort_block(length: int):
    def sort(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        flat = {name: table[name].combine_chunks().flatten() for name in ("ids", "starts", "sizes", "known")}
        starts, sizes = flat["starts"].to_numpy(), flat["sizes"].to_numpy().astype(np.int64)
        known = flat["known"].to_numpy(zero_copy_only=False)
        data = np.frombuffer(b"".join(unpack(part.as_py()) for part in table["data"]), np.uint8)
        own = np.flatnonzero(~known)
        begin = np.cumsum(sizes[own]) - sizes[own]
        count = sizes[own] - length + 1
        owner = np.repeat(np.arange(len(own)), count)
        within = np.arange(int(count.sum())) - (np.cumsum(count) - count)[owner]
        hits = np.flatnonzero(repeated_places(data, begin[owner] + within, length))
        owner, within = owner[hits], within[hits]
        new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(within) != 1)][:len(hits)])
        last = np.r_[new[1:], len(hits)][:len(new)] - 1
        first = starts[own[owner[new]]]
        whole = np.flatnonzero(known)
        return pa.table({"id": flat["ids"].take(pa.array(np.r_[own[owner[new]], whole])),
                         "first": pa.array(np.r_[first + within[new], starts[whole]]),
                         "end": pa.array(np.r_[first + within[last] + length, starts[whole] + sizes[whole]])})

    return sort


def repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, first, end) of byte ranges whose every byte lies in a repeated string; ranges may overlap."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    kind = rows.schema["id"].dataType.simpleString()
    dealt = map_batches(rows, _deal(length, total // BLOCK_TEXT_BYTES + 1),
                        f"block long, ids array<{kind}>, starts array<long>, sizes array<int>, known array<boolean>, data binary")
    ship_library(docs.sparkSession)
    return dealt.groupBy("block").applyInArrow(_sort_block(length), f"id {kind}, first long, end long")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` holds its remaining bytes."""
    found = materialize(repeated_passages(docs, length, id_col, text_col), "passages")
    spans = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(spans, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(1).cast(pa.binary()), batch.column(2)
            sizes, removed, runs, kept = [], [], [], []
            for text, own in zip(texts, spans):
                text, parts, upto, count = text.as_py() or b"", [], 0, 0
                for span in own.as_py() or ():
                    if span["first"] > upto or not count:
                        parts.append(text[upto:span["first"]])
                        count += 1
                    upto = max(upto, span["end"])
                parts.append(text[upto:])
                kept.append(b"".join(parts))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                runs.append(count)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                  names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(rows, cut, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                                  "n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, base: str) -> DataFrame:
    """What is left of the documents under ``base`` without repeated passages: counts and a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
