"""Embedding near-duplicates against all pairs, tiles of large buckets, and the whole pipeline."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import embeddings, links

VECTORS = "vec_id long, embedding array<float>, label int"


def test_embeddings_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.05 * (i % 5)).tolist(), i % 2) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], None), (302, None, 0), (303, [0.0] * 16, 0), (304, [], 0),
             (305, [math.nan] * 16, 0), (306, [1.0, None], 0), (307, [1.0, 2.0], 0), (308, [2.0, 4.0], 0)]
    got = {row.id: row for row in embeddings.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()}
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows
              if v and label is not None and None not in v and any(v) and not math.isnan(v[0])]
    near = [(a[0], b[0]) for at, a in enumerate(usable) for b in usable[at + 1:] if a[2] == b[2] and len(a[1]) == len(b[1])
            and a[1] @ b[1] / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.98]
    lowest, count = {row[0]: row[0] for row in rows}, dict.fromkeys((row[0] for row in rows), 0)
    for a, b in near:
        count[a] += 1
        count[b] += 1
    for _ in range(20):
        for a, b in near:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert {i: (row.links, row.component) for i, row in got.items()} == {i: (count[i], lowest[i]) for i in lowest}
    assert embeddings.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


def test_large_buckets_keep_every_pair(spark):
    rows = spark.range(50).select(F.lit(1).alias("bucket"), F.col("id").alias("item"))
    tiles = links.split_buckets(rows, ["bucket"], "item", 10).collect()
    by_tile: dict[tuple, set] = {}
    for row in tiles:
        by_tile.setdefault((row.tile_a, row.tile_b), set()).add(row["item"])
    assert len(by_tile) > 1
    assert all(any({a, b} <= own for own in by_tile.values()) for a in range(50) for b in range(a))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = {row.node: row.component for row in
             links.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}


def test_pipeline_judges_rows_without_own_id_by_their_text(spark, tmp_path):
    spark.createDataFrame([(1, "tiny item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, "a tiny item"), (None, "clean"), (3, "tiny item"), (3, "clean too"), (4, ""), (5, ""),
                                  (5, "text of an id that an empty row has as well")], "doc_id long, text string")
    clean = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert sorted(row.text for row in clean.collect()) == sorted(
        ["clean", "clean too", "", "", "text of an id that an empty row has as well"])
    left = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted((row.doc_id or 0, row.text) for row in left) == sorted(
        (doc_id or 0, text) for doc_id, text in {tuple(row) for row in docs.collect()} - {(5, "")})


def test_pipeline_stages_keep_columns_and_take_effect(spark, odd_dir):
    source = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs, left = source, [source.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == source.columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.8 * left[0]
    tokens = corpus_pipeline.token_ids(spark, docs, odd_dir)
    assert tokens.count() == left[-1]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, source.limit(0), odd_dir).count() == 0
