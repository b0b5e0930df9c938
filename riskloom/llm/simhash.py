"""SimHash near-duplicates: fingerprints linked when few of their 64 bits differ.

Pigeonhole blocks find the pairs: with the fingerprint cut into ``max_bits + 2``
blocks, two fingerprints that differ in at most ``max_bits`` bits agree on at least
two whole blocks. Fingerprints are therefore bucketed by every pair of blocks and
compared within buckets only.

Defined results: a NULL or blank text has no words and fingerprint 0; equal
fingerprints always link; repeated rows are returned as often as they occur; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.links import connected_components, forest, split_buckets
from riskloom.llm.workers import map_batches
from riskloom.session import materialize

HASH_SEED = 42
TILE_ROWS = 1000
CHUNK_ROWS = 100_000

# The eight bits of a byte, first bit first, each in a byte of its own.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles.

    Words are runs without ASCII white space, with A-Z lower-cased. A shingle counts as
    often as it occurs; a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, HASH_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle_words].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[start:end], HASH_SEED)
                  for start, end in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
    octets = np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
    # Sums of up to 255 hashes fit the single bytes of a spread octet.
    sums = np.add.reduceat(_SPREAD[octets], np.arange(0, len(octets), 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document, the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, compute, f"id {id_type}, fingerprint long")


def _block_masks(max_bits: int) -> list[int]:
    """A mask for each pair of blocks, as signed longs."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
    return masks.view(np.int64).tolist()


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Chunks of a sorted stream (tile, part, node, print) that never cut a tile in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < CHUNK_ROWS:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        tile = table.column("tile").to_numpy()
        cut = int(np.searchsorted(tile, tile[-1]))
        if cut:
            yield tuple(column.to_numpy() for column in table.slice(0, cut).columns)
        held = table.slice(cut).to_batches()
    if held:
        yield tuple(column.to_numpy() for column in pa.Table.from_batches(held).columns)


def _compare(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, part, node, prints in _whole_buckets(batches):
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            sizes = np.diff(np.r_[starts, len(tile)])
            end = np.repeat(starts + sizes, sizes)
            # Two parts that meet: pairs within a part are compared in that part's own tile.
            crossing = np.repeat(np.maximum.reduceat(part, starts) != np.minimum.reduceat(part, starts), sizes)
            left, right, step = [], [], 0
            at = np.arange(len(tile))
            while len(at := at[at + (step := step + 1) < end[at]]):
                close = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits
                close &= ~crossing[at] | (part[at] != part[at + step])
                left.append(at[close])
                right.append(at[close] + step)
            if left:
                a, b = np.concatenate(left), np.concatenate(right)
                root = forest(a, b, len(tile))
                linked = np.flatnonzero(root != np.arange(len(tile)))
                yield pa.record_batch([pa.array(node[linked]), pa.array(node[root[linked]])],
                                      names=["a", "b"])

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component) of every document.

    ``component`` is the smallest id reachable over links between fingerprints that
    differ in at most ``max_bits`` bits, the document's own id included. Copies share one
    fingerprint and are compared once; ids must be whole numbers.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("node"))
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(mask).alias("bits"))
                     for i, mask in enumerate(_block_masks(max_bits))])
    items = classes.select("node", "fingerprint", F.inline(keys))
    tiles = (split_buckets(items, ["blocks", "bits"], "node", TILE_ROWS)
             .select(F.xxhash64("blocks", "bits", "tile_a", "tile_b").alias("tile"), "part", "node",
                     "fingerprint")
             .repartition("tile").sortWithinPartitions("tile"))
    components = connected_components(map_batches(tiles, _compare(max_bits), "a long, b long"))
    named = (classes.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component")))
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component")


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of the documents under ``base``: fingerprint and smallest linked id."""
    found = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
