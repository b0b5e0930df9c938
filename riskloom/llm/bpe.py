"""Encoding texts with byte-pair merges and decoding them again.

Frequent words are counted over the whole corpus and compiled, with their ids, into a
transducer (:mod:`riskloom.llm.lexicon`) that every task maps into memory; any other word
is merged exactly, pair by pair. The tokenizer file is a JSON file of the ``tokenizers``
library whose model merges the bytes of lower-cased words that end in a word suffix and
drops white space.

Defined results: a NULL or blank text has no tokens and decodes to an empty text;
repeated rows are returned as often as they occur; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from tempfile import mkdtemp

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from riskloom.llm.lexicon import Lexicon, compile_lexicon
from riskloom.llm.ragged import encode_by_word, slices
from riskloom.llm.workers import map_batches
from riskloom.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"

#: A word enters the lexicon from this share of all words on, so it holds 250,000 at most.
WORD_SHARE = 4e-6

LONG_PIECE = 100
CACHED_WORDS = 200_000
COUNT_BYTES = 8_000_000
ENCODE_BYTES = 2_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Bpe:
    """A byte-pair vocabulary read from a tokenizer file."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.pieces_and_ends = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") + r"|\n").findall
        symbols = byte_symbols()
        self.inner = [vocabulary[symbol] for symbol in symbols]
        self.last = [vocabulary[symbol + suffix] for symbol in symbols]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocabulary[a + b] for a, b in model["merges"]]
        self.merger, self.merger_ids = self._native_merger()
        self.tokens = [""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, number in (vocabulary | special).items():
            self.tokens[number] = token

    def _native_merger(self) -> tuple[Encoding, np.ndarray]:
        """An encoder of compiled code that merges pieces, each ended by a space, and the id of each of its ranks.

        A piece holds no space, so one can stand for the end of a word: joining it to the last byte
        ranks before all merges. The encoder joins any two neighbours that spell a token. That is the
        same as following the list of merges if every token comes out of its own bytes, so tokens
        that do not, and never can, are left out.
        """
        spelled = {number: bytes([byte]) for byte, number in enumerate(self.inner)}
        spelled |= {number: bytes([byte]) + b" " for byte, number in enumerate(self.last)}
        ids = [*self.inner, *self.last]
        ranks = {spelled[number]: rank for rank, number in enumerate(ids)}
        for (left, right), number in zip(self.ranks, self.merged):
            spelled[number] = text = spelled[left] + spelled[right]
            symbols = [self.inner[byte] for byte in text.removesuffix(b" ")]
            if text.endswith(b" "):
                symbols[-1] = self.last[text[-2]]
            if text not in ranks and self._merge(symbols) == [number]:
                ranks[text] = len(ids)
                ids.append(number)
        return Encoding("pieces", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}), np.array(ids)

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of a text without spaces, special tokens included."""
        ids: list[int] = []
        for part in self.special_pattern.split(word.decode("utf-8", "replace")):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                # Lower-cased letter by letter: a capital sigma never becomes a final one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                pieces = self.pieces(plain)
                if len(plain) <= LONG_PIECE:
                    ids += self.merger_ids[self.merger.encode_ordinary(" ".join([*pieces, ""]))].tolist() if pieces else []
                else:
                    for piece in pieces:
                        ids += self.merge(piece.encode("utf-8"))
        return ids

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each of many words, most of them in one go."""
        ids: list = [None] * len(words)
        short = []
        for at, word in enumerate(words):
            if len(word) > LONG_PIECE or b"<" in word:  # may hold a special token
                ids[at] = np.array(self.encode_word(word), np.int32)
            else:
                short.append(at)
        # A line feed, which no word holds, ends each word and stays a piece of its own.
        text = b"".join([words[at] + b"\n" for at in short]).decode("utf-8", "replace")
        pieces = self.pieces_and_ends(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        flat = self.merger_ids[self.merger.encode_ordinary(" ".join([*pieces, ""]))] if pieces else np.empty(0, np.int64)
        flat = flat.astype(np.int32)
        start = 0
        for at, end in zip(short, np.flatnonzero(flat == self.last[10]).tolist(), strict=True):
            ids[at] = flat[start:end]
            start = end + 1
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Join the pair that was learned first, leftmost first, until no known pair is left."""
        ids = [self.inner[byte] for byte in piece[:-1]] + [self.last[piece[-1]]]
        return self._merge_long(ids) if len(ids) > LONG_PIECE else self._merge(ids)

    def _merge(self, ids: list[int]) -> list[int]:
        ranks, none = self.ranks, len(self.merged)
        while len(ids) > 1:
            pairs = [ranks.get(pair, none) for pair in zip(ids, ids[1:])]
            if (best := min(pairs)) == none:
                break
            joined, at = [], 0
            while at < len(ids):
                if at < len(pairs) and pairs[at] == best:
                    joined.append(self.merged[best])
                    at += 2
                else:
                    joined.append(ids[at])
                    at += 1
            ids = joined
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a queue of pairs, for pieces of any length."""
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(self.ranks[pair], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            right = after[at]
            if ids[at] < 0 or right >= size or self.ranks.get((ids[at], ids[right])) != rank:
                continue
            ids[at], ids[right] = self.merged[rank], -1
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size:
                    new = self.ranks.get((ids[left], ids[after[left]]))
                    if new is not None:
                        heapq.heappush(queue, (new, left))
        return [number for number in ids if number >= 0]

    @functools.cached_property
    def written(self) -> pa.Array:
        """The text of every token."""
        return pa.array(self.tokens, pa.string())

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The text of each document, whose ids lie between two of ``ends``."""
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.written.take(pa.array(ids)))
        return pc.binary_join(tokens, " ")


@functools.lru_cache(2)
def _vocabulary(path: str) -> Bpe:
    return Bpe(path)


class Encoder:
    """Encodes words by the lexicon, and others by merging; held by a Python worker."""

    def __init__(self, tokenizer: str, lexicon: str) -> None:
        self.bpe, self.lexicon = _vocabulary(tokenizer), Lexicon(lexicon)
        self.merged: dict[bytes, np.ndarray] = {}

    def __call__(self, words: list[bytes]) -> list[np.ndarray]:
        places = self.lexicon.find(words)
        known = np.flatnonzero(places >= 0)
        ids: list = [None] * len(words)
        for at, own in zip(known.tolist(), self.lexicon.outputs(places[known])):
            ids[at] = own
        unknown = np.flatnonzero(places < 0).tolist()
        new = [words[at] for at in unknown if words[at] not in self.merged]
        if len(self.merged) + len(new) > CACHED_WORDS:
            self.merged.clear()
            new = [words[at] for at in unknown]
        self.merged.update(zip(new, self.bpe.encode_words(new)))
        for at in unknown:
            ids[at] = self.merged[words[at]]
        return ids


@functools.lru_cache(1)
def _encoder(tokenizer: str, lexicon: str) -> Encoder:
    return Encoder(tokenizer, lexicon)


def _count_words(share: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0), COUNT_BYTES):
                counts = Counter(word for text in texts for word in text.replace(b"\n", b" ").split(b" "))
                counts.pop(b"", None)
                total = counts.total()
                often = {word: n for word, n in counts.items() if n > 1 and n >= share * total}
                yield pa.record_batch(
                    [pa.array([*often, None], pa.binary()), pa.array([*often.values(), total], pa.int64())],
                    names=["word", "n"])

    return count


def frequent_words(docs: DataFrame, text_col: str = "text", share: float = WORD_SHARE) -> list[bytes]:
    """The words that make up at least ``share`` of all words of the corpus, at most ``1 / share``.

    Counted over every text. A task leaves out what is rarer than ``share`` in a slice of
    its texts, so a word close to the limit may be missed; it is then merged when it occurs.
    """
    counts = materialize(map_batches(docs.select(text_col), _count_words(share), "word binary, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    often = counts.where(F.col("word").isNotNull() & (F.col("n") >= share * total))
    return [bytes(row.word) for row in often.select("word").collect()]


def build_lexicon(docs: DataFrame, tokenizer: str, text_col: str = "text", share: float = WORD_SHARE) -> str:
    """Compile the corpus's frequent words and hand the lexicon to the executors; returns its name."""
    bpe = _vocabulary(tokenizer)
    words = {word: bpe.encode_word(word) for word in frequent_words(docs, text_col, share)}
    path = Path(mkdtemp(prefix="lexicon-")) / f"lexicon-{uuid.uuid4().hex}.bin"
    compile_lexicon(words, str(path))
    context = docs.sparkSession.sparkContext
    context.addFile(str(path))
    context.addFile(tokenizer)
    return path.name


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every document: its token ids and what they decode to."""
    lexicon, name = build_lexicon(docs, tokenizer, text_col), os.path.basename(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name), SparkFiles.get(lexicon))
        for batch in batches:
            for first, texts in slices(batch.column(1), ENCODE_BYTES):
                ids, sizes = encode_by_word(texts, encoder)
                ends = np.cumsum([0, *sizes])
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(texts)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                     encoder.bpe.decode(ids, ends)],
                    names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, encode,
                       f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")


def corpus_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of the documents under ``base``."""
    tokens = encode_and_decode(spark.read.parquet(f"{base}/documents.parquet"),
                               os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return tokens.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
