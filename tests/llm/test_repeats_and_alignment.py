"""Exact duplicates, periodic runs and token alignment on small invented texts, against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import alignment, exact, periods
from riskloom.session import materialize

DOCS = "doc_id long, text string, row string, run int, id string"
ODD_TEXTS = [None, "", " \n\t ", "One line", "ONE line", "É Σ", "é Σ", "abc" * 20_000, "word " * 5_000, "a\x1cb\x85　x 😀"]


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented texts in a table whose other columns are named like the operators' own."""
    return spark.createDataFrame([(i, text, "x", 1, "y") for i, text in enumerate(ODD_TEXTS)], DOCS)


@pytest.mark.parametrize("largest", [False, True])
def test_equal_texts_keep_one_row(spark, no_docs, largest):
    rng = np.random.default_rng(4)
    rows = [(int(i), str(rng.choice(["Same", "same", "other", f"own {i}"])), "", 0, "") for i in rng.permutation(400)]
    rows += [(500, None, "", 0, ""), (501, "", "", 0, ""), (502, "É", "", 0, ""), (503, "é", "", 0, "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(40)
    groups = defaultdict(list)
    for number, text, *_ in rows:
        groups[re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")].append(number)
    pick = max if largest else min
    want = sorted((i, pick(own), len(own), i == pick(own)) for own in groups.values() for i in own)
    # Two runs meet at once, so that forty partitions take several rounds.
    for bits in (1, 4):
        got = exact.exact_duplicates(docs, largest, merge_bits=bits)
        assert sorted(tuple(row)[:4] for row in got.collect()) == want
    assert exact.exact_duplicates(no_docs, largest).count() == 0


def test_rows_that_share_an_id_or_have_none_keep_one(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "b"), (4, "c")], "doc_id long, text string")
    for largest in (False, True):
        kept = exact.exact_duplicates(docs, largest).where("kept").select("id", "group_size").collect()
        assert sorted(tuple(row) for row in kept if row.id) == [(3, 3), (4, 1)]
        assert [tuple(row) for row in kept if not row.id] == [(None, 2)]


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search(spark, odd_docs, no_docs):
    rng = np.random.default_rng(7)
    texts = []
    for _ in range(150):
        words: list[str] = []
        for _ in range(int(rng.integers(1, 5))):
            words += rng.choice(list("abc"), int(rng.integers(0, 40))).tolist()
            period = rng.choice(list("abcd"), int(rng.integers(1, 40))).tolist()
            words += (period * 12)[:int(len(period) * rng.uniform(2, 6)) + int(rng.integers(0, 24))]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, text, "", 0, "") for i, text in enumerate(texts)], DOCS).union(
        odd_docs.withColumn("doc_id", F.col("doc_id") + 1000))
    got = {row.id: row for row in periods.periodic_runs(docs).collect()}
    for number, text in [*enumerate(texts), *enumerate(ODD_TEXTS, 1000)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain_runs(words) if number != 1008 else [(0, 5_000, 1)]
        assert [tuple(run) for run in got[number].runs] == runs
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert got[number].collapsed == " ".join(word for at, word in enumerate(words) if at not in gone)
    assert periods.run_digests(no_docs).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    thrice, often = [f"w{i}" for i in range(9)] * 3, ["x", "y"] * 13
    docs = spark.createDataFrame([(1, " ".join([*thrice, *often])), (2, "nothing"), (3, " ".join([*often, "-", *often]))],
                                 "doc_id long, text string")
    got = {row.doc_id: tuple(row)[1:6] for row in periods.run_digests(docs).collect()}
    assert got == {1: (2, 27, 26, 2, 13_000), 2: (0, None, None, None, None), 3: (2, 0, 26, 2, 13_000)}


def test_alignment_equals_a_merge_of_ends():
    rng = np.random.default_rng(8)
    for lane in (1, 3, 256):
        for _ in range(60):
            size = int(rng.integers(1, 300))
            dense = rng.uniform(0.2, 1)
            a, b = (np.flatnonzero(np.r_[rng.random(size) < share, True]) + 1 for share in (dense, rng.uniform(0.2, 1)))
            if rng.random() < 0.5:  # mostly the same ends
                b = np.union1d(a[rng.random(len(a)) < 0.9], a[-1:])
            want, i, j = [3], 0, 0
            while True:
                left, right = a[i] <= b[j], b[j] <= a[i]
                i, j = i + left, j + right
                if i == len(a):
                    break
                want.append(int(left) + 2 * int(right))
            assert alignment.align(a, b, lane).tolist() == want
    assert len(alignment.align(np.empty(0, np.int64), np.empty(0, np.int64))) == 0


def test_links_are_weighed_over_the_corpus(spark, sf0001, odd_docs, no_docs):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").union(
        odd_docs.select(F.col("doc_id") + 10**9, "text")).union(
        spark.createDataFrame([(-1, "a<|endoftext|>b <s> ▁")], "doc_id long, text string"))
    aligned = materialize(alignment.align_tokens(docs, *paths), "aligned")
    rows = {row.id: Row(a=np.frombuffer(row.a, alignment.ID).tolist(), b=np.frombuffer(row.b, alignment.ID).tolist())
            for row in aligned.collect()}
    both = alignment.Tokenizers(*paths)
    links, counts = {}, Counter()
    for number, row in rows.items():
        own, i, j = [], 0, 0
        a_ends, b_ends = (list(accumulate(len(side[token]) for token in tokens)) for side, tokens in
                          ((both.a_bytes, row.a), (both.b_bytes, row.b)))
        while i < len(row.a):
            own.append((row.a[i], row.b[j]))
            i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
        links[number] = own
        counts.update(own)
    best: dict[int, int] = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = {number: (sum(counts[pair] == best[pair[1]] for pair in own), sum(counts[pair] for pair in own))
            for number, own in links.items()}
    # With a high share most pairs are joined, with a low one all are looked up.
    for share in (1e-3, 2e-6):
        got = alignment.weigh_links(aligned, "id", share).collect()
        assert {row.row: (row.n_best, row.count_sum) for row in got} == want
    text = {row.doc_id: row.text for row in docs.collect()}
    assert all(b"".join(map(both.a_bytes.__getitem__, row.a)) == (b" " + text[number].encode() if row.a else b"")
               for number, row in rows.items())
    library = Tokenizer.from_file(paths[0])
    library.encode_special_tokens = True
    assert all(row.a == library.encode(" " + text[number]).ids for number, row in rows.items() if row.a)
    assert rows[-1].a == [] and rows[10**9].a == rows[10**9 + 1].b == [] and rows[10**9 + 7].a
    assert alignment.weigh_links(alignment.align_tokens(no_docs, *paths), "id").count() == 0


def test_ids_are_stored_as_small_as_their_vocabulary_allows():
    moves = pa.array([bytes([3, 2, 3]), b"", bytes([3])])
    for vocabulary, size in ((50_000, 2), (1 << 16, 2), (70_000, 4)):
        kind, last = alignment._id_type(vocabulary), vocabulary - 1
        a, b = (pa.array([np.array(own, kind).tobytes() for own in side]) for side in (
            ([last, 5], [], [7]), ([1, 2, last], [], [9])))
        assert kind.itemsize == size
        part, = alignment._parts(iter([pa.record_batch([a, b, moves], names=["a", "b", "moves"])]))
        assert part.pairs().tolist() == [last << 32 | 1, last << 32 | 2, 5 << 32 | last, 7 << 32 | 9]
        assert part.a_cuts.tolist() == [0, 2, 2, 3] and part.b_cuts.tolist() == [0, 3, 3, 4]
