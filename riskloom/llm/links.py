"""Linking near-duplicates: bounded comparison tiles and connected components.

A similarity operator first puts items into buckets so that all pairs to compare
share a bucket. Buckets may be huge, so :func:`split_buckets` deals each one out
into tiles of bounded size that together still hold every pair of the bucket. The
code that compares a tile reports a spanning forest (:func:`forest`) instead of
all its links, and :func:`connected_components` joins those forests up.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize


def split_buckets(items: DataFrame, keys: list[str], item: str, limit: int) -> DataFrame:
    """Deal the buckets ``keys`` of ``items`` out into tiles of about ``2 * limit`` rows.

    A bucket of more than ``limit`` rows is cut into parts by a hash of ``item``, and
    every two parts meet in the tile (``tile_a``, ``tile_b``), ``tile_a <= tile_b``;
    ``part`` tells which of the two a row belongs to. Smaller buckets are one tile.
    """
    large = (items.groupBy(*keys).agg(F.count("*").alias("bucket_rows")).where(F.col("bucket_rows") > limit)
             .select(*keys, F.ceil(F.col("bucket_rows") / limit).cast("int").alias("parts")))
    parts: Column = F.coalesce("parts", F.lit(1))
    own = items.join(large, keys, "left").withColumn(
        "part", F.pmod(F.xxhash64(item), parts).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least("part", other).alias("tile_a"), F.greatest("part", other).alias("tile_b")))
    return own.select(*items.columns, "part", F.inline(meets))


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index that each of ``size`` indices reaches over the links ``a[i] - b[i]``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        linked = root.copy()
        np.minimum.at(linked, root[a], low)
        np.minimum.at(linked, root[b], low)
        while not np.array_equal(shorter := linked[linked], linked):
            linked = shorter
        if np.array_equal(linked, root):
            return root
        root = linked


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the undirected ``edges`` (a, b).

    ``component`` is the smallest node reachable. Alternating star contraction: every
    node hands its neighbours to the smallest one it knows, until each component is a
    star around its smallest node. A round's edges are written to shared storage, so a
    lost executor costs one round at most, and a node with very many neighbours is only
    ever aggregated or joined with a single row. Rows with a NULL end are ignored.
    """
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), "edges")
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = materialize(small, "edges")
        after = _signature(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                             .distinct())
