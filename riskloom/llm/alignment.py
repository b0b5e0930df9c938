"""Aligning the tokens that two tokenizers give the same text.

Both token sequences cover the same bytes, so where their tokens end at one byte the text
can be cut, and the tokens between two cuts belong together. Most groups are one to one:
from a cut on, widening windows of both lists of ends are compared at the current index
shift, which jumps a whole stretch of single tokens at once. At the first difference the
lagging side advances token by token until both ends meet, and the search goes on at the
new shift. Many places of a slice of the corpus are aligned in step.

Aligned tokens are linked where their bytes overlap. How often two ids are linked in the
whole corpus tells which id of one vocabulary stands for an id of the other.

Defined results: a text that is NULL or empty, or that a tokenizer does not give back byte
for byte, has no tokens; repeated rows are returned as often as they occur; other columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import byte_symbols
from riskloom.llm.ragged import slices
from riskloom.llm.workers import map_batches
from riskloom.session import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

#: How the byte-level tokenizer splits a text before it merges.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Tokens of the first tokenizer between the places that are aligned in step.
LANE_TOKENS = 256
#: Texts are encoded in slices of about so many bytes.
SLICE_BYTES = 1_000_000
#: Aligned documents are read in parts of about so many links.
PART_LINKS = 250_000
#: Id pairs with this share of all links are handed to every task, so 500,000 at most.
PAIR_SHARE = 2e-6

A_MOVES, B_MOVES, NEW_GROUP = 1, 2, 3
#: How ids are stored, and those of a vocabulary that has more than 65,536.
ID, LARGE_ID = np.dtype("<u2"), np.dtype("<u4")


class Tokenizers:
    """A byte-level and a piece tokenizer, with the bytes of each of their tokens.

    The ids of the byte-level one rise in the order of its merges, as is usual.
    """

    def __init__(self, byte_path: str, piece_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        octet = {symbol: value for value, symbol in enumerate(byte_symbols())}
        spec = json.loads(Path(byte_path).read_text(encoding="utf-8"))
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(map(octet.__getitem__, token)): number
                 for token, number in spec["model"]["vocab"].items() if token not in special}
        self.a = Encoding(byte_path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else
                        self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.fromiter(map(len, side), np.int64, len(side))
                                          for side in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text from both tokenizers, none where they do not give it back."""
        plain = [text.decode("utf-8", "replace") for text in texts]
        a = [self.a.encode_ordinary(" " + text) for text in plain]
        b = self.b.encode(plain, num_threads=1)
        for row, text in enumerate(texts):
            want = b" " + text
            if not text or b"".join(map(self.a_bytes.__getitem__, a[row])) != want \
                    or b"".join(map(self.b_bytes.__getitem__, b[row])) != want:
                a[row], b[row] = [], []
        return a, b


@functools.lru_cache(1)
def _tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    return Tokenizers(byte_path, piece_path)


def align(a_ends: np.ndarray, b_ends: np.ndarray, lane: int = LANE_TOKENS) -> np.ndarray:
    """How each link of overlapping tokens follows the one before: which side moves on.

    Both arrays of ends rise strictly and end alike. A value is ``A_MOVES``, ``B_MOVES`` or,
    where both sides do and a group begins, ``NEW_GROUP``.
    """
    total = len(a_ends)
    links = np.zeros(total + len(b_ends) + 1, np.int8)  # by the tokens of both sides before the link
    if not total:
        return links[:0]
    # Places to start from: the next cut after every so many tokens.
    i = np.arange(lane, total, lane)
    j = np.searchsorted(b_ends, a_ends[i])
    while (apart := a_ends[i] != b_ends[j]).any():
        lagging = a_ends[i] < b_ends[j]
        i, j = i + (apart & lagging), j + (apart & ~lagging)
    i, at = np.unique(np.r_[0, i + 1], return_index=True)
    j = np.r_[0, j + 1][at]
    stop = np.r_[i[1:], total]
    a_ends, b_ends = np.r_[a_ends, 0], np.r_[b_ends, 0]
    while len(live := np.flatnonzero(i < stop)):
        i, j, stop = i[live], j[live], stop[live]
        even, width = np.arange(len(i)), 2
        while len(even):
            ahead = np.arange(width)
            left = np.minimum(i[even, None] + ahead, total)
            same = a_ends[left] == b_ends[np.minimum(j[even, None] + ahead, len(b_ends) - 1)]
            same &= left < stop[even, None]
            whole = same.all(axis=1)
            length = np.where(whole, width, same.argmin(axis=1))
            row, step = np.nonzero(ahead < length[:, None])
            links[(i + j)[even[row]] + 2 * step] = NEW_GROUP
            i[even] += length
            j[even] += length
            even, width = even[whole], 2 * width
        apart = np.flatnonzero(i < stop)
        links[i[apart] + j[apart]] = NEW_GROUP
        while len(apart):
            a_end, b_end = a_ends[i[apart]], b_ends[j[apart]]
            i[apart] += a_end <= b_end
            j[apart] += b_end <= a_end
            apart, moved = apart[a_end != b_end], (a_end < b_end)[a_end != b_end]
            links[i[apart] + j[apart]] = np.where(moved, A_MOVES, B_MOVES)
    return links[links > 0]


def _id_type(vocabulary: int) -> np.dtype:
    """The smallest type that holds every id below ``vocabulary``."""
    return ID if vocabulary <= 1 << 16 else LARGE_ID


def _ragged(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((number for own in lists for number in own), np.int32, int(sizes.sum())), sizes


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of each document's own values."""
    ends = np.cumsum([0, *sizes * values.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, a, b, moves) of every document: its ids from both tokenizers and how they are linked.

    Ids are stored as little-endian unsigned integers, of 16 bits for a vocabulary that fits and
    of 32 for a larger one, and moves as bytes. The first link joins the first tokens; each of
    ``moves`` tells whether the next token of A (1), of B (2) or of both (3, a new group) comes
    in. The piece tokenizer puts a space before a text, so the byte-level one gets the text with
    a space too.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(byte_tokenizer)
    context.addFile(piece_tokenizer)
    names = os.path.basename(byte_tokenizer), os.path.basename(piece_tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*map(SparkFiles.get, names))
        a_type, b_type = _id_type(len(both.a_bytes)), _id_type(len(both.b_bytes))
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                (a, a_sizes), (b, b_sizes) = map(_ragged, both.encode(texts))
                moves = align(np.cumsum(both.a_lengths[a]), np.cumsum(both.b_lengths[b]))
                # The links of a text are those with its tokens of A.
                before = np.searchsorted(np.cumsum(moves & A_MOVES > 0), np.cumsum([0, *a_sizes]) + 1)
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(texts)), _binary(a.astype(a_type), a_sizes), _binary(b.astype(b_type), b_sizes),
                     _binary(moves, np.diff(before))], names=["id", "a", "b", "moves"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, encode, f"id {rows.schema['id'].dataType.simpleString()}, "
                                     "a binary, b binary, moves binary")


def _flat(column: pa.Array, values: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``values`` numbers of all documents in a column of bytes, and where each document's begin and end."""
    bounds = _bounds(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    size = len(data) // max(values, 1) or 1
    return data.view(f"<u{size}"), (bounds - bounds[0]) // size


def _bounds(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)


class _Links:
    """Some aligned documents as flat arrays, with the bounds of each document in them."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.batch = batch
        moves = batch.column("moves")
        self.moves, self.moves_cuts = _flat(moves, int(np.ptp(_bounds(moves)[[0, -1]])))
        self.a_at = np.cumsum(self.moves & A_MOVES > 0) - 1
        self.b_at = np.cumsum(self.moves & B_MOVES > 0) - 1
        # Every token is linked, so the links tell how many ids a column holds.
        self.a, self.a_cuts = _flat(batch.column("a"), int(self.a_at.max(initial=-1)) + 1)
        self.b, self.b_cuts = _flat(batch.column("b"), int(self.b_at.max(initial=-1)) + 1)

    def pairs(self) -> np.ndarray:
        """The id pair of every link."""
        return self.a[self.a_at].astype(np.int64) << 32 | self.b[self.b_at]

    def per_document(self, values: np.ndarray) -> pa.Array:
        """The sums of a value of every link by document."""
        return pa.array(np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][self.moves_cuts]))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Links]:
    """Batches of aligned documents in parts of bounded size; a longer document is a part of its own."""
    for batch in batches:
        ends, start = _bounds(batch.column("moves")), 0
        while start < batch.num_rows:
            end = max(int(np.searchsorted(ends, ends[start] + PART_LINKS, "right")) - 1, start + 1)
            yield _Links(batch.slice(start, end - start))
            start = end


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, b, n): how many links of the corpus join two ids; ``pair`` is A's id shifted by 32 bits, and B's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            pairs, n = np.unique(part.pairs(), return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    found = map_batches(aligned.select("a", "b", "moves"), count, "pair long, n long")
    return found.groupBy("pair").agg(F.sum("n").alias("n")).select(
        "pair", F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b"), "n")


def weigh_links(aligned: DataFrame, row_col: str, share: float = PAIR_SHARE) -> DataFrame:
    """(row, n_best, count_sum) for each row of ``aligned`` with links, named by its own number ``row_col``.

    A link's count is how often the corpus links its two ids. ``n_best`` are the links whose
    count no other link of B's id exceeds, ``count_sum`` adds up all counts. Pairs that hold
    ``share`` of all links are looked up in the tasks, and rarer ones joined.
    """
    counts = materialize(link_counts(aligned), "link-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = counts.where(F.col("n") >= share * total).select("pair", "n").toPandas().sort_values("pair")
    best = counts.groupBy("b").agg(F.max("n").alias("best"))  # a row for each id of B's vocabulary at most
    highest = best.toPandas()
    table = np.zeros(int(highest["b"].max()) + 1 if len(highest) else 1, np.int64)
    table[highest["b"]] = highest["best"]
    shared = aligned.sparkSession.sparkContext.broadcast((often["pair"].to_numpy(), often["n"].to_numpy(), table))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_n, best_n = shared.value
        for part in _parts(batches):
            pairs, rows = part.pairs(), part.batch.column("row").to_numpy()
            place = np.searchsorted(known, pairs)
            found = np.r_[known, -1][place] == pairs
            n = np.where(found, np.r_[known_n, 0][place], 0)
            sums, tops = part.per_document(n), part.per_document(found & (n == best_n[pairs & (2**32 - 1)]))
            rare = np.flatnonzero(~found)
            owner = rows[np.searchsorted(part.moves_cuts, rare, "right") - 1]
            nothing = pa.array(np.zeros(len(rare), np.int64))
            yield pa.record_batch(
                [pa.array(np.r_[rows, owner]), pa.concat_arrays([tops, nothing]), pa.concat_arrays([sums, nothing]),
                 pa.array(np.r_[np.zeros(len(rows), np.int64), pairs[rare]], mask=np.arange(len(rows) + len(rare)) < len(rows))],
                names=["row", "n_best", "count_sum", "pair"])

    parts = materialize(map_batches(aligned.select(F.col(row_col).alias("row"), "a", "b", "moves"), weigh,
                                    "row long, n_best long, count_sum long, pair long"), "link-weights")
    rare = (parts.where("pair IS NOT NULL").groupBy("row", "pair").agg(F.count("*").alias("links"))
            .join(counts.join(best, "b"), "pair")
            .select("row", F.expr("if(n = best, links, 0)").alias("n_best"), F.expr("links * n").alias("count_sum")))
    return (parts.where("pair IS NULL").select(rare.columns).unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


@functools.lru_cache(1)
def _written(ids: int) -> list[bytes]:
    """Every id below ``ids`` in decimals, followed by each of the three marks."""
    return [b"%d%c" % (number, mark) for number in range(ids) for mark in b",|;"]


def group_digests(aligned: DataFrame) -> DataFrame:
    """(row, counts of tokens, groups and links, digest of the groups written out) of aligned documents."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            a, b, begins = part.a, part.b, part.moves == NEW_GROUP
            a_first, b_first = np.r_[part.a_at[begins], len(a)], np.r_[part.b_at[begins], len(b)]
            a_group, b_group = (np.repeat(np.arange(len(first) - 1), np.diff(first)) for first in (a_first, b_first))
            # A group is written as its ids of A, parted by commas and ended by a bar, then those of B.
            codes = np.empty(len(a) + len(b), np.int64)
            codes[np.arange(len(a)) + b_first[a_group]] = 3 * a.astype(np.int64)
            codes[np.arange(len(b)) + a_first[b_group + 1]] = 3 * b.astype(np.int64)
            ends = a_first[1:] + b_first[1:]
            codes[ends - np.diff(b_first) - 1] += 1
            codes[ends - 1] += 2
            words = _written(1 << int(codes.max(initial=0) // 3).bit_length())
            cuts = (part.a_cuts + part.b_cuts).tolist()
            digests = [hashlib.sha256(b"".join(map(words.__getitem__, codes[start:end].tolist()))[:-1]).hexdigest()
                       if end > start else "" for start, end in zip(cuts, cuts[1:])]
            yield pa.record_batch(
                [part.batch.column("row"), *(pa.array(np.diff(own)) for own in (part.a_cuts, part.b_cuts)),
                 part.per_document(begins), pa.array(np.diff(part.moves_cuts)), pa.array(digests, pa.string())],
                names=["row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])

    return map_batches(aligned.select("row", "a", "b", "moves"), digest,
                       "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document under ``base``."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, BYTE_TOKENIZER),
                           os.path.join(folder, PIECE_TOKENIZER))
    # Numbers are given once and written, so that a row keeps its own whenever it is read.
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    weights = weigh_links(aligned, "row")
    return (aligned.select("row", F.col("id").alias("doc_id")).join(group_digests(aligned), "row")
            .join(weights, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
