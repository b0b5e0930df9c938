"""Token ids as compact binary tables that training jobs read back in order.

A row holds one document, in ascending order of document id. Its ids are cut into blocks
of 128 and stored by patched frames of reference: the block's minimum is subtracted, the
differences are packed at the width that fits most of them, and the high bits of the few
larger ones go to an exception list. Columns:

* ``id``, ``n_tokens``; ``shard`` and ``first``: the file part and the ids before it there
* ``minimum``, ``width``, ``block_start``: per block, its minimum, its width in bits and
  where it starts in ``packed``, so a reader can open any block by itself
* ``packed``: little-endian 64-bit words, two for each bit of width
* ``exception_at``, ``exception_high``: place in the document and high bits of an outlier

Spark writes the tables, so a task that fails or runs twice leaves nothing behind.

Defined results: a NULL or empty text holds the end id alone; repeated rows are written as
often as they occur; rows without an id come first; other columns are ignored; an empty
table gives an empty table.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.ragged import encode_by_word, gather, slices
from riskloom.llm.workers import map_batches
from riskloom.session import fresh_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK = 128
PERCENTILE = 95
CACHED_WORDS = 500_000

COLUMNS = ("n_tokens int, shard int, first long, minimum array<int>, width array<int>, block_start array<int>, "
           "packed binary, exception_at array<int>, exception_high array<int>")


class WordEncoder:
    """Encodes words with the ``tokenizers`` library; a Python worker holds the last ones."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[bytes, np.ndarray] = {}

    def __call__(self, words: list[bytes]) -> list[np.ndarray]:
        new = [word for word in words if word not in self.ids]
        if len(self.ids) + len(new) > CACHED_WORDS:
            self.ids.clear()
            new = words
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            encoded = self.tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in part],
                                                       add_special_tokens=False)
            self.ids.update(zip(part, (np.array(x.ids, np.int32) for x in encoded)))
        return [self.ids[word] for word in words]


@functools.lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values, pa.int32()))


def pack(ids: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """The block columns of documents of ``sizes`` ids each (one at least)."""
    blocks = -(-sizes // BLOCK)
    first_block = np.cumsum(blocks) - blocks
    document = np.repeat(np.arange(len(sizes)), np.diff(np.r_[0, np.cumsum(sizes)]))
    offset = np.arange(len(ids)) - (np.cumsum(sizes) - sizes)[document]
    row, column = first_block[document] + offset // BLOCK, offset % BLOCK
    table = np.full((int(blocks.sum()), BLOCK), np.iinfo(np.int64).max)
    table[row, column] = ids
    minimum = table.min(axis=1)
    table[table == np.iinfo(np.int64).max] = 0
    filled = np.bincount(row, minlength=len(table))
    table -= np.where(np.arange(BLOCK) < filled[:, None], minimum[:, None], 0)
    at = BLOCK * PERCENTILE // 100
    common = np.partition(table, at, axis=1)[:, at]
    width = np.ceil(np.log2(common + 1)).astype(np.int64)
    high = table >> width[:, None]
    out_row, out_column = np.nonzero(high)
    exceptions = high[out_row, out_column]
    words = 2 * width
    start = np.cumsum(words) - words
    packed = np.zeros(int(words.sum()), np.uint64)
    for bits in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == bits)
        low = (table[rows] & ((1 << bits) - 1)).astype(np.uint64).T.copy()
        out = np.zeros((2 * bits, len(rows)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * bits, 64)
            out[word] |= low[i] << np.uint64(shift)
            if shift + bits > 64:
                out[word + 1] |= low[i] >> np.uint64(64 - shift)
        packed[start[rows][:, None] + np.arange(2 * bits)] = out.T
    owner = np.repeat(np.arange(len(sizes)), blocks)
    doc_words = np.bincount(owner, words, len(sizes)).astype(np.int64)
    doc_start = np.cumsum(doc_words) - doc_words
    ends = pa.array(np.r_[0, np.cumsum(doc_words)] * 8, pa.int32())
    return {
        "minimum": _lists(minimum, blocks), "width": _lists(width, blocks),
        "block_start": _lists(start - doc_start[owner], blocks),
        "packed": pa.Array.from_buffers(pa.binary(), len(sizes), [None, ends.buffers()[1],
                                                                  pa.py_buffer(packed.astype("<u8"))]),
        "exception_at": _lists((out_row - first_block[owner[out_row]]) * BLOCK + out_column,
                               counts := np.bincount(owner[out_row], minlength=len(sizes))),
        "exception_high": _lists(exceptions, counts),
    }


def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(all ids, ids of each document) from rows of block columns."""
    def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
        column = batch.column(name)
        return column.flatten().to_numpy().astype(np.int64), np.diff(column.offsets.to_numpy())

    (minimum, blocks), (width, _), (start, _) = flat("minimum"), flat("width"), flat("block_start")
    (place, counts), (high, _) = flat("exception_at"), flat("exception_high")
    sizes = batch.column("n_tokens").to_numpy().astype(np.int64)
    raw = b"".join(batch.column("packed").to_pylist())
    packed = np.frombuffer(raw, "<u8")
    owner = np.repeat(np.arange(len(sizes)), blocks)
    words = np.bincount(owner, 2 * width, len(sizes)).astype(np.int64)
    start = start + (np.cumsum(words) - words)[owner]
    table = np.zeros((len(minimum), BLOCK), np.int64)
    for bits in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == bits)
        source = packed[start[rows] + np.arange(2 * bits)[:, None]]
        out = np.empty((BLOCK, len(rows)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * bits, 64)
            out[i] = source[word] >> np.uint64(shift)
            if shift + bits > 64:
                out[i] |= source[word + 1] << np.uint64(64 - shift)
        table[rows] = (out & np.uint64((1 << bits) - 1)).astype(np.int64).T
    first_block = np.cumsum(blocks) - blocks
    at = first_block[np.repeat(np.arange(len(sizes)), counts)] + place // BLOCK
    table[at, place % BLOCK] |= high << width[at]
    table += minimum[:, None]
    return gather(table.reshape(-1), first_block * BLOCK, sizes), sizes


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in order of document id.

    The tokenizer must drop white space before it merges, as each distinct word is encoded once.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(SparkFiles.get(name)), 0
        shard = TaskContext.get().partitionId()
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                ids, sizes = encode_by_word(texts, encoder)
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                columns = {"id": batch.column(0).slice(first, len(texts)), "n_tokens": pa.array(sizes, pa.int32()),
                           "shard": pa.array(np.full(len(sizes), shard), pa.int32()),
                           "first": pa.array(before + np.cumsum(sizes) - sizes)}
                before += int(sizes.sum())
                yield pa.record_batch(columns | pack(ids, sizes))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.orderBy("id", F.xxhash64("text"))
    map_batches(ordered, encode, f"id {rows.schema['id'].dataType.simpleString()}, {COLUMNS}").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, tokens) of every document written to ``path``.

    ``start`` counts the ids of all documents before it; ``tokens`` holds its ids as
    little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(path)
    # One row for each file part.
    parts = table.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    offsets = parts.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, sizes = unpack(part)
                ends = pa.array(np.r_[0, np.cumsum(sizes)] * 4, pa.int32())
                tokens = pa.Array.from_buffers(pa.binary(), len(sizes),
                                               [None, ends.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([part.column("id"), part.column("shard"), part.column("first"), tokens],
                                      names=["id", "shard", "first", "tokens"])

    read = map_batches(table, decode, f"id {table.schema['id'].dataType.simpleString()}, shard int, first long, "
                                      "tokens binary")
    return read.join(F.broadcast(offsets), "shard").select(
        "id", (F.col("before") + F.col("first")).alias("start"), "tokens")


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of the documents under ``base`` and check them from the files: place, count, checksum."""
    path = fresh_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{base}/documents.parquet"),
                 os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
