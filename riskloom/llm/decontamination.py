"""Finding benchmark passages in training documents, as a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words (an item of fewer words is one
window). To hold a window, a document must hold its rarest word, so that word is the only one
joined: every occurrence of it in a document proposes one place for the window. The place must
lie within the document, and the words there must equal the window. Rarity is counted over all
documents. Only DataFrame functions are used.

Defined results: NULL texts and texts without a word match nothing, as documents and as items;
repeated documents are all returned; rows that share an id, or have none, are judged each by its
own text; items that share a window are all reported; other columns are ignored; an empty benchmark leaves
every document clean.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import materialize

WINDOW_WORDS = 10
#: Windows handed to every task at once; a larger benchmark is matched in several passes.
WINDOWS_PER_PASS = 200_000

NOT_A_WORD = r"[\x00-/:-`{-\x7F]+"
ANY_CASE_WORD = r"[^\x00-/:-@\[-`{-\x7F]+"


def words(text: str) -> Column:
    """The words of column ``text``: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(plain, NOT_A_WORD), "")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A number that only rows with the same id and text share, and so the same matches."""
    return F.xxhash64(id_col, F.coalesce(text_col, F.lit("")))


def windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, window) for all windows of all items."""
    texts = items.select(F.col(id_col).alias("item"), words(text_col).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    return texts.select("item", F.explode(F.transform(
        starts, lambda start: F.slice("words", start, WINDOW_WORDS))).alias("window")).distinct()


def _rarest_words(found: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """(item, window, word, place): each window with its rarest word and the words before that one."""
    vocabulary = found.select(F.explode("window").alias("word")).distinct()
    often = docs.select(F.explode(words(text_col)).alias("word"))
    counts = often.join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").count()
    each = (found.select("item", "window", F.posexplode("window").alias("place", "word"))
            .join(counts, "word", "left")
            .withColumn("rank", F.struct(F.coalesce("count", F.lit(0)), F.col("word"), F.col("place"))))
    return each.groupBy("item", "window").agg(F.min("rank").alias("rank")).select(
        "item", "window", F.col("rank.word").alias("word"), F.col("rank.place").alias("place"))


def matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            item_col: str = "item_id") -> DataFrame:
    """(id, start, words, item) for every occurrence of an item's window in a document."""
    found = materialize(windows(items, item_col, "text"), "windows")
    passes = -(-found.count() // WINDOWS_PER_PASS)
    result = None
    for number in range(max(passes, 1)):
        own = found.where(F.pmod(F.xxhash64("window"), F.lit(max(passes, 1))) == number)
        prefixes = materialize(_rarest_words(own, docs, text_col), "window-prefixes")
        texts = docs.select(F.col(id_col).alias("id"), words(text_col).alias("words"))
        placed = texts.select("id", "words", F.posexplode("words").alias("at", "word"))
        start = F.col("at") - F.col("place")
        same = ((placed["word"] == prefixes["word"]) & (start >= 0) & (start + F.size("window") <= F.size("words"))
                & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")))
        hits = placed.join(F.broadcast(prefixes), same).select(
            "id", start.alias("start"), F.size("window").alias("words"), "item")
        result = hits if result is None else result.unionByName(hits)
    return result


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id") -> DataFrame:
    """(id, n_words, n_hit, items) of every document: its words, those inside an occurrence, and whose they are."""
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
    spans = matches(keyed, items, "row", "text", item_col).groupBy("id").agg(
        F.collect_set(F.struct("start", "words")).alias("spans"), F.collect_set("item").alias("items"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda span: F.sequence(span["start"], span["start"] + span["words"] - 1)))))
    hit = spans.select(F.col("id").alias("row"), covered.alias("n_hit"), "items")
    sizes = keyed.select("id", "row", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).alias("n_words"))
    return sizes.join(hit, "row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array()).alias("items"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents under ``base`` hold passages of its benchmark, and how much of them."""
    found = contamination(spark.read.parquet(f"{base}/documents.parquet"),
                          spark.read.parquet(f"{base}/benchmark.parquet"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
