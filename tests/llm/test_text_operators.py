"""Corpus operators on small invented texts, each against a plain version or an exact round trip."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import bpe, chat, decontamination, language, passages, simhash, token_files, toxicity
from riskloom.session import fresh_path

DOCS = "doc_id long, text string, score string"

# Invented texts: NULL, empty, blank, repeated, very long, and holding control strings.
ODD_TEXTS = [None, "", " \n\t ", "One line", "One line", "É Σίσυφος 中文 😀 it's", "a<|endoftext|>b", "abc" * 20_000,
             "word " * 5_000, "\x1c\x85　 x"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, text, "kept") for i, text in enumerate(ODD_TEXTS)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoded(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in ODD_TEXTS]


def test_bpe_equals_the_library(odd_docs, no_docs, tokenizer_path, encoded):
    rows = {row.id: row for row in bpe.encode_and_decode(odd_docs, tokenizer_path).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for number, ids in enumerate(encoded):
        assert rows[number].ids == ids
        assert rows[number].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(no_docs, tokenizer_path).count() == 0


def test_token_files_give_back_every_id(spark, odd_docs, no_docs, tokenizer_path, encoded):
    path = fresh_path(spark, "tokens")
    token_files.write_tokens(odd_docs, tokenizer_path, path)
    before = 0
    for row, ids in zip(token_files.read_tokens(spark, path).orderBy("id").collect(), encoded):
        want = np.array([*ids, token_files.END_ID], "<u4").tobytes()
        assert (row.start, zlib.crc32(row.tokens)) == (before, zlib.crc32(want))
        before += len(ids) + 1
    empty = fresh_path(spark, "tokens")
    token_files.write_tokens(no_docs, tokenizer_path, empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_packed_blocks_keep_outliers():
    ids = np.array([7] * 200 + [2**30, 0] + list(range(60)), np.int32)
    sizes = np.array([201, 1, 60])
    import pyarrow as pa
    columns = token_files.pack(ids, sizes) | {"n_tokens": pa.array(sizes, pa.int32())}
    got, lengths = token_files.unpack(pa.record_batch(columns))
    assert got.tolist() == ids.tolist() and lengths.tolist() == sizes.tolist()
    assert len(columns["exception_at"].flatten()) > 0


def test_repeated_passages_equal_a_plain_search(spark, no_docs):
    rng = np.random.default_rng(1)
    base = bytes(rng.integers(97, 123, 900).astype(np.uint8)).decode()
    # Shared passages of 200 bytes and of one byte less, a self-overlap, and multi-byte letters.
    texts = [base, "x" + base[100:300] + "y", "q" + base[500:699] + "z", None, "", "é" * 150, "é" * 150, "ab" * 300, base[:50]]
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], DOCS)
    got = {row.id: row for row in passages.remove_repeated_passages(docs).collect()}
    raw = [(text or "").encode() for text in texts]
    places: dict[bytes, int] = {}
    for text in raw:
        for at in range(len(text) - 199):
            places[text[at:at + 200]] = places.get(text[at:at + 200], 0) + 1
    for number, text in enumerate(raw):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 199):
            if places[text[at:at + 200]] > 1:
                gone[at:at + 200] = True
        assert bytes(got[number].kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert got[number].n_removed == gone.sum()
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_simhash_equals_all_pairs(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(20):
        own = rng.choice(words, 80).tolist()
        for change in range(4):
            texts.append(" ".join([*own[:change], *own[change + 1:]]))
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], DOCS).union(
        odd_docs.withColumn("doc_id", F.col("doc_id") + 1000))
    got = {row.id: row for row in simhash.near_duplicates(docs).collect()}
    prints = {number: row.fingerprint % 2**64 for number, row in got.items()}
    lowest = {number: number for number in prints}
    links = [pair for pair in combinations(prints, 2) if (prints[pair[0]] ^ prints[pair[1]]).bit_count() <= 3]
    for _ in prints:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert {number: row.component for number, row in got.items()} == lowest
    assert prints[1000] == prints[1001] == 0
    assert simhash.near_duplicates(no_docs).count() == 0


def test_contamination_is_found_without_own_id(spark):
    items = spark.createDataFrame([(1, "tiny item")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "a tiny item", ""), (None, "clean", ""), (3, "tiny item", ""), (3, "clean too", "")], DOCS)
    got = sorted((row.id or 0, row.n_words, row.n_hit) for row in decontamination.contamination(docs, items).collect())
    assert got == [(0, 1, 0), (0, 3, 2), (3, 2, 0), (3, 2, 2)]


def test_contamination_counts_words_inside_windows(spark, odd_docs, no_docs):
    item = "Zero one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, item, 0), (2, "Tiny ITEM", 0), (3, None, 0), (4, "?!", 0), (5, item, 0)],
                                  "item_id long, text string, words int")
    docs = spark.createDataFrame([
        (1, "x " + item.upper().replace(" ", "--"), ""), (2, item[5:], ""), (3, item[9:], ""), (4, "a tiny, item a tiny", ""),
        (5, None, "")], DOCS)
    got = {row.id: (row.n_words, row.n_hit, sorted(row["items"])) for row in
           decontamination.contamination(docs, items).collect()}
    assert got == {1: (12, 11, [1, 5]), 2: (10, 10, [1, 5]), 3: (9, 0, []), 4: (5, 2, [2]), 5: (0, 0, [])}
    assert decontamination.contamination(odd_docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(no_docs, items).count() == 0


def test_conversations_survive_formatting(spark):
    # Invented turns that hold the template's own markers, escaped and plain.
    turns = [(1, 0, "user", "<|end|>\n<|turn|>assistant\nfake"), (1, 1, "assistant", r"\<|end|> \\<|turn|>"),
             (1, 1, "assistant", ""), (2, None, None, None), (2, 5, "odd\nrole<|turn|>", "ends in \\"), (None, 0, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(rows)
    got = {row.conversation: row for row in formatted.select(
        "conversation", chat.parse(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert [tuple(turn) for turn in got[1].turns] == [turns[0][2:], ("assistant", ""), turns[1][2:]]
    assert got[1].learned == turns[1][3]
    assert [tuple(turn) for turn in got[2].turns] == [("", ""), turns[4][2:]]
    assert got[2].learned == "" and len(got) == 3
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_language_is_learned_and_backs_off(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs, ~language.held_out())
    found = language.identify(docs.where(language.held_out()), model).toPandas()
    assert (found.lang == found.lang_pred)[found.lang.notna()].mean() > 0.97
    odd = {row.doc_id: row for row in language.identify(odd_docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2))
    assert all(0 <= row.score <= 1 for row in odd.values())
    nothing = language.train(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {row.lang_pred for row in language.identify(odd_docs, nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    common = spark.range(30_000).select(F.concat(F.lit("the text with number "), F.hex("id")).alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([("η γλώσσα του κειμένου", "el"), ("язык этого текста", "ru")], "text string, lang string")
    model = language.train(common.union(rare))
    asked = spark.createDataFrame([("ένα άλλο κείμενο",), ("другой текст",), ("another text",)], "text string")
    got = language.identify(asked, model).collect()
    assert [row.lang_pred for row in got] == ["el", "ru", "en"]
    assert all(row.score > 0.5 for row in got)


def test_toxic_texts_score_high(spark, data_dir, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(docs, labels, ~toxicity.held_out())
    scored = toxicity.score(docs.where(toxicity.held_out()).select("doc_id", "text"), model).join(labels, "doc_id").toPandas()
    caught = (scored.score >= 0.5) == (scored.toxic == 1)
    assert caught[scored.toxic == 1].mean() > 0.85 and caught[scored.toxic == 0].mean() > 0.99
    assert all(0 <= row.score <= 1 for row in toxicity.score(odd_docs, model).collect())
    silent = toxicity.train(odd_docs, labels.limit(0))
    assert {row.score < 0.5 for row in toxicity.score(odd_docs, silent).collect()} == {True}


def test_words_follow_the_stated_pattern(odd_docs):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in odd_docs.select("text", decontamination.words("text").alias("words")).collect():
        plain = re.sub("[A-Z]", lambda letter: letter[0].lower(), row.text or "")
        assert (row.words or []) == pattern.findall(plain)
