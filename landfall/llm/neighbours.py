"""Near-duplicate embeddings by cross-polytope hashing with fast rotations.

A random rotation, made of sign flips and Hadamard transforms, turns a vector;
its hash is the axis that it then points along most.  Vectors a small angle apart
often share the axis.  Every vector also enters the buckets it nearly fell into
(multiprobe), which finds close pairs with few tables.  Only vectors that share a
bucket are compared, by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.buckets import in_blocks
from landfall.llm.components import component_labels
from landfall.llm.staging import staged
from landfall.llm.texts import mixed

THRESHOLD = 0.9
# A bucket is named by the axes of several rotations; more of them make more buckets,
# so that a bucket holds about this many vectors however many there are.
BUCKET_ROWS = 64
# Tables by number of axes.  At a cosine of 0.9, a pair shares a bucket of one table with
# probability 0.68 for two axes and 0.82 times that for each further one, so these
# miss about 1 pair in 10,000; closer pairs are missed less.
TABLES = {2: 8, 3: 12, 4: 15, 5: 20}


def bucket_axes(count: int, size: float) -> int:
    """How many axes name a bucket, for ``count`` vectors of ``size`` components."""
    width = 1 << max(int(size) - 1, 1).bit_length()
    return next((axes for axes in TABLES if count <= BUCKET_ROWS * width**axes), max(TABLES))


def _hadamard(values: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    width, half = values.shape[1], 1
    while half < width:
        pairs = values.reshape(len(values), -1, 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(values), width)
        half *= 2
    return values / np.sqrt(width)


def bucket_keys(vectors: np.ndarray, axes: int) -> np.ndarray:
    """The bucket keys of every row, ``2 ** axes`` for each table with the best first."""
    tables, probes = TABLES[axes], 1 << axes
    count, size = vectors.shape
    width = 1 << max(size - 1, 1).bit_length()
    padded = np.zeros((count, width))
    padded[:, :size] = vectors
    signs = np.random.default_rng(size).choice((-1.0, 1.0), (tables, axes, 3, width))
    choices = np.array(list(product((0, 1), repeat=axes)))
    keys = np.empty((count, tables, probes), np.uint64)
    rows = np.arange(count)[:, None]
    for table in range(tables):
        nearest, losses = [], []
        for flips in signs[table]:
            turned = padded
            for flip in flips:
                turned = _hadamard(turned * flip)
            strength = np.abs(turned)
            best = np.argpartition(-strength, 1, axis=1)[:, :2]
            order = np.argsort(-strength[rows, best], axis=1, kind="stable")
            best = best[rows, order]
            nearest.append(2 * best + (turned[rows, best] > 0))
            losses.append(strength[rows, best[:, :1]][:, 0] - strength[rows, best[:, 1:]][:, 0])
        loss = np.stack(losses, 1) @ choices.T
        chosen = np.argsort(loss, axis=1, kind="stable")
        key = np.full((count, probes), size * tables + table, np.uint64)
        for axis, found in enumerate(nearest):
            picked = np.take_along_axis(found, choices[chosen, axis], 1)
            key = key * np.uint64(2 * width) + picked.astype(np.uint64)
        keys[:, table] = mixed(key)
    return keys.reshape(count, -1).view(np.int64)


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaled first, so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and row limits of a list column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths())
    return np.asarray(column.flatten(), np.float64), np.concatenate([[0], np.cumsum(sizes)])


def _by_size(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and their vectors, one matrix for each vector length."""
    values, bounds = _matrix(column)
    sizes = np.diff(bounds)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[bounds[rows][:, None] + np.arange(size)]


def _hasher(axes: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros((batch.num_rows, TABLES[axes] << axes), np.int64)
            for rows, vectors in _by_size(batch["vector"]):
                keys[rows] = bucket_keys(units(vectors), axes)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.reshape(-1))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])

    return hashed


def _met_before(keys: np.ndarray, probes: int, key: int, pairs: np.ndarray) -> np.ndarray:
    """Which of the ``pairs`` (a square of flags) share a bucket that comes before ``key``.

    Buckets are ordered by table, then by key.
    """
    before = np.zeros(pairs.shape, bool)
    for table in range(0, keys.shape[1], probes):
        own = keys[:, table : table + probes]
        last = (own == key).any()
        for column in range(probes):
            for row in range(probes):
                same = own[:, None, row] == own[None, :, column]
                if last:
                    same &= (own[:, row] < key)[:, None]
                before |= same
        if last or not (pairs & ~before).any():
            break
    return before


def _links(key: int, vectors: np.ndarray, side: np.ndarray, cross: bool, threshold: float, axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Flags for the linked pairs of one bucket block (or of two, if ``cross``), and for those that count here.

    A pair may meet in several buckets; it counts in the first that it shares.
    """
    near = vectors @ vectors.T >= threshold
    np.fill_diagonal(near, False)
    if cross:
        near &= side[:, None] != side[None, :]
    if not near.any():
        return near, near
    return near, near & ~_met_before(bucket_keys(vectors, axes), 1 << axes, key, near)


def _matcher(threshold: float, axes: int):
    def match(group: pa.Table) -> pa.Table:
        """For every vector with links in this group: how many count here, and its local root."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        group = group.sort_by([("key", "ascending"), ("one", "ascending"), ("other", "ascending"), ("id", "ascending")])
        key, one, other, ids, copies, side = (group[name].to_numpy() for name in ("key", "one", "other", "id", "copies", "block"))
        values, bounds = _matrix(group["vector"])
        turns = np.flatnonzero((np.diff(key, prepend=key[0] - 1) != 0) | (np.diff(one, prepend=-1) != 0) | (np.diff(other, prepend=-1) != 0))
        for begin, end in zip(turns.tolist(), [*turns[1:].tolist(), len(key)]):
            vectors = values[bounds[begin] : bounds[end]].reshape(end - begin, -1)
            near, counted = _links(key[begin], units(vectors), side[begin:end], one[begin] != other[begin], threshold, axes)
            touched = np.flatnonzero(near.any(1))
            if not len(touched):
                continue
            root, before = np.arange(end - begin), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(before, np.where(near, before, end).min(1))
            names = ids[begin:end]
            found.append((names[touched], (counted @ copies[begin:end])[touched], names[root[touched]]))
        parts = [np.concatenate(part) for part in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table({"id": parts[0], "links": parts[1], "root": parts[2]})

    return match


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, key: str, vector: str, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``: one row per vector.

    Returns ``key``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the smallest key reachable).  Equal vectors are compared as
    one.  Vectors that are null, empty, zero or not finite, and vectors of other
    lengths, are never linked.  Crowded buckets are compared in blocks, so no task
    holds more than a few thousand vectors of one bucket.  Pairs close to the
    threshold are missed with the probability given at ``TABLES``.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    good = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    classes = staged(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    schema = "vector array<{}>, id {}, copies long, keys array<long>".format(
        classes.schema["vector"].dataType.elementType.simpleString(), classes.schema["id"].dataType.simpleString())
    count, size = classes.agg(F.count("*"), F.coalesce(F.avg(F.size("vector")), F.lit(0.0))).first()
    axes = bucket_axes(count, size)
    hashed = staged(classes.mapInArrow(_hasher(axes), schema), "vector-keys")
    met = in_blocks(hashed.select(F.explode("keys").alias("key"), "id", "copies", "vector"))
    found = staged(met.groupBy("group").applyInArrow(_matcher(threshold, axes), "id long, links long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = component_labels(found, "id", "root")
    known = classes.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    known = known.select(
        F.col("vector").alias("same"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )
    linked = known.where("n_links > 0")
    return rows.join(linked, F.col("vector") == F.col("same"), "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    found = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
