"""Near-duplicate embeddings: vectors of one label linked when their cosine reaches a threshold.

Vectors are turned onto their principal axes, so the first coordinates hold most of each
product. Two unit vectors within the threshold lie close on the first axis: each label is cut
into slabs along it, and slabs are compared in tiles of bounded size. A tile multiplies a few
leading coordinates at a time and drops a pair as soon as its partial product plus the product
of the remaining norms cannot reach the threshold. What is left is decided by the cosine of the
vectors as given, in double precision.

Defined results: vectors that are NULL, zero, empty or hold a NULL or non-finite component, and
those without a label, link with nothing and stay; equal vectors are compared once and always
link; vectors of different lengths never link; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.links import connected_components, forest, split_buckets
from riskloom.llm.workers import map_batches, ship_library
from riskloom.session import materialize

TILE_ROWS = 1000
LEADING = 8
PAIRS_AT_ONCE = 50_000
#: Slack for rounding when a bound is compared with the threshold.
SLACK = 1e-9


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _by_size(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their vectors as a matrix) for each vector length in a column."""
    sizes = np.diff(column.offsets.to_numpy())
    flat, starts = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)].astype(float)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The principal axes of the unit vectors of each length, from one pass over column ``vector``.

    Only the sums of products reach the driver: the square of a vector's length.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _by_size(batch.column(0)):
                unit = _units(matrix)
                sums[unit.shape[1]] = sums.get(unit.shape[1], 0) + unit.T @ unit
        for size, total in sums.items():
            yield pa.record_batch([pa.array(np.full(size * size, size), pa.int32()),
                                   pa.array(np.arange(size * size), pa.int32()), pa.array(total.reshape(-1))],
                                  names=["size", "cell", "value"])

    rows = (map_batches(vectors.select("vector"), products, "size int, cell int, value double")
            .groupBy("size", "cell").agg(F.sum("value").alias("value")).toPandas())
    axes = {}
    for size, cells in rows.groupby("size"):
        square = cells.sort_values("cell")["value"].to_numpy().reshape(size, size)
        axes[int(size)] = np.linalg.eigh(square)[1][:, ::-1]
    return axes


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two matrices whose cosine reaches ``threshold``."""
    a, b = _units(left) @ axes, _units(right) @ axes
    rest_a = np.sqrt(np.maximum(np.cumsum(a[:, ::-1] ** 2, axis=1)[:, ::-1], 0))
    rest_b = np.sqrt(np.maximum(np.cumsum(b[:, ::-1] ** 2, axis=1)[:, ::-1], 0))
    done = min(LEADING, a.shape[1])
    product = a[:, :done] @ b[:, :done].T
    bound = product + np.outer(rest_a[:, done], rest_b[:, done]) if done < a.shape[1] else product
    rows, columns = np.nonzero(bound >= threshold - SLACK)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(rows), PAIRS_AT_ONCE):
        i, j = rows[at:at + PAIRS_AT_ONCE], columns[at:at + PAIRS_AT_ONCE]
        partial, upto = product[i, j], done
        while upto < a.shape[1] and len(i):
            following = min(upto + LEADING, a.shape[1])
            partial = partial + np.einsum("ij,ij->i", a[i, upto:following], b[j, upto:following])
            upto = following
            rest = rest_a[i, upto] * rest_b[j, upto] if upto < a.shape[1] else 0
            open_ = partial + rest >= threshold - SLACK
            i, j, partial = i[open_], j[open_], partial[open_]
        cosine = np.einsum("ij,ij->i", left[i], right[j]) / (
            np.linalg.norm(left[i], axis=1) * np.linalg.norm(right[j], axis=1))
        found.append((i[cosine >= threshold], j[cosine >= threshold]))
    if not found:
        return rows, columns
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, links, component) of every vector: vectors linked directly, and the smallest id reachable."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("vector", lambda x: x != 0))
    classes = materialize(usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")),
                          "vectors")
    spark, axes = vectors.sparkSession, principal_axes(classes)
    shared, width = spark.sparkContext.broadcast(axes), float(np.sqrt(2 - 2 * threshold) + SLACK)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slab = np.zeros(batch.num_rows, np.int64)
            for own, matrix in _by_size(batch.column("vector")):
                slab[own] = np.floor(_units(matrix) @ shared.value[matrix.shape[1]][:, 0] / width)
            yield batch.append_column("slab", pa.array(slab))

    placed = map_batches(classes.withColumn("dimensions", F.size("vector")), place,
                         classes.withColumn("dimensions", F.size("vector")).withColumn("slab", F.lit(0).cast("long")).schema)
    # A vector is at home in its slab and a guest in the next one, where guests are not compared.
    items = placed.select("label", "dimensions", "node", "copies", "vector", F.inline(F.array(
        F.struct(F.col("slab"), F.lit(False).alias("guest")),
        F.struct((F.col("slab") + 1).alias("slab"), F.lit(True).alias("guest")))))
    keys = ["label", "dimensions", "slab"]
    tiles = split_buckets(items, keys, "node", TILE_ROWS)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        part, guest = table["part"].to_numpy(), table["guest"].to_numpy(zero_copy_only=False)
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        (_, matrix), = _by_size(table["vector"].chunk(0))
        first, last = table["tile_a"][0].as_py(), table["tile_b"][0].as_py()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == last)
        i, j = linked_pairs(matrix[left], matrix[right], shared.value[matrix.shape[1]], threshold)
        i, j = left[i], right[j]
        new = ~(guest[i] & guest[j]) & ((i < j) | (first != last))
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        root, linked = node[forest(i, j, len(node))], np.flatnonzero(links)
        return pa.table({"a": node[linked], "b": root[linked], "links": links[linked].astype(np.int64)})

    ship_library(spark)
    found = materialize(tiles.groupBy(*keys, "tile_a", "tile_b").applyInArrow(compare, "a long, b long, links long"),
                        "vector-links")
    named = (classes.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
             .join(connected_components(found), "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    return rows.join(named, ["label", "vector"], "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and near-duplicate classes of the embeddings under ``base``; one vector of each class is kept."""
    found = near_duplicates(spark.read.parquet(f"{base}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"),
                        F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
