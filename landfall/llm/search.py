"""Exact top-k search by refining histograms of the scores.

All scores of all queries are computed in every pass, but only counts travel: the
first pass counts scores in wide bins, and each next pass looks into the bin
where a query's k-th score lies.  When bins are one wide, the k-th score is known
exactly; a last pass returns the scores from there on, ties by smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.neighbours import _by_size
from landfall.llm.staging import staged

SCALE = 1024
TOP = 10
# Bits dropped from a score in each pass.
SHIFTS = (16, 8, 0)
QUERY_BLOCK = 4096
ROWS_AT_ONCE = 2048
_LEAST = np.iinfo(np.int64).min


def scaled(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors)


def _products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer inner products; plain floating point where it can't round."""
    most = np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * rows.shape[1]
    if most < 2**53:
        return (rows @ queries.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in rows], [[int(x) for x in row] for row in queries]
    limit = 2**63 - 1
    return np.array([[max(-limit, min(limit, sum(map(int.__mul__, a, b)))) for b in whole[1]] for a in whole[0]], np.int64).reshape(len(rows), len(queries))


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, vectors: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row ids, query places, scores) for rows and queries of one length; a query's own row is left out."""
    sizes = np.array([len(vector) for vector in vectors])
    blocks = {size: (np.flatnonzero(sizes == size), scaled(np.stack([v for v in vectors if len(v) == size]))) for size in set(sizes.tolist())}
    for batch in batches:
        names = batch["id"].to_numpy()
        for rows, matrix in _by_size(batch["vector"]):
            if matrix.shape[1] not in blocks:
                continue
            places, queries = blocks[matrix.shape[1]]
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = names[rows[at : at + ROWS_AT_ONCE]]
                scores = _products(scaled(matrix[at : at + ROWS_AT_ONCE]), queries)
                scores[part[:, None] == ids[places][None, :]] = _LEAST
                yield part, places, scores


def _counter(ids: np.ndarray, vectors: list[np.ndarray], shift: int, low: np.ndarray, high: np.ndarray, top: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, places, scores in _scored(batches, ids, vectors):
            # Bins below the k-th score of these rows can't hold the overall k-th.
            bins = scores >> shift
            floor = np.partition(bins, -top, axis=0)[-top] if len(bins) >= top else np.full(len(places), _LEAST)
            used = (scores != _LEAST) & (bins >= floor) & (scores >= low[places]) & (scores <= high[places])
            row, query = np.nonzero(used)
            if len(row):
                pairs = np.stack([places[query], bins[row, query]])
                pairs, numbers = np.unique(pairs, axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(numbers)], names=["query", "bin", "n"])

    return count


def _chooser(ids: np.ndarray, vectors: list[np.ndarray], least: np.ndarray, top: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, places, scores in _scored(batches, ids, vectors):
            order = np.argsort(names, kind="stable")
            names, scores = names[order], scores[order]
            fits = scores != _LEAST
            equal = fits & (scores == least[places])
            # Of the rows that tie for the last places, the first few ids are enough.
            equal &= np.cumsum(equal, axis=0) <= top
            row, query = np.nonzero(equal | fits & (scores > least[places]))
            columns = [pa.array(ids[places[query]]), pa.array(names[row]), pa.array(scores[row, query])]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "id", "score"])

    return choose


def _search_block(rows: DataFrame, block: pa.Table, top: int) -> DataFrame:
    ids, vectors = block["id"].to_numpy(), [np.asarray(vector, np.float64) for vector in block["vector"].to_pylist()]
    wanted = np.full(len(ids), top)
    low, high = np.full(len(ids), _LEAST + 1), np.full(len(ids), np.iinfo(np.int64).max)
    for shift in SHIFTS:
        counted = rows.mapInArrow(_counter(ids, vectors, shift, low, high, top), "query long, bin long, n long")
        counted = counted.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        # The bins of a query down to its k-th score: at most k for every query.
        above = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
        counted = counted.withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0))).where(F.col("above") < top)
        found = counted.toArrow().sort_by([("query", "ascending"), ("bin", "descending")])
        reached = np.zeros(len(ids), bool)
        for query, place, number, before in zip(*(found[name].to_pylist() for name in ("query", "bin", "n", "above"))):
            if not reached[query] and before + number >= wanted[query]:
                reached[query] = True
                low[query], high[query] = max(place << shift, _LEAST + 1), (place + 1 << shift) - 1
                wanted[query] -= before
        # With fewer than k candidates, every score counts.
        low[~reached], high[~reached] = _LEAST + 1, _LEAST + 1
    return rows.mapInArrow(_chooser(ids, vectors, low, top), "query_id long, id long, score long")


def top_scores(rows: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows with the highest score for every query.

    Both frames have ``id`` (long) and ``vector``.  A score is the inner product of
    the vectors' components, each scaled by 1024 and rounded down.  Returns
    ``query_id``, ``rank``, ``id`` and ``score``; ties go to the smaller id, and a
    query never finds its own id.  Vectors that are null or not finite take no
    part; vectors of different lengths don't meet.  Queries are handled in blocks
    of a fixed size, each against all rows.
    """
    finite = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows, queries = rows.where(finite & F.col("id").isNotNull()), queries.where(finite & F.col("id").isNotNull())
    queries = staged(queries.select("id", "vector"), "search-queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    place = F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))
    found = None
    for number in range(blocks):
        block = queries.where(place == number).toArrow()
        if block.num_rows:
            part = staged(_search_block(rows.select("id", "vector"), block, top), "search-results")
            found = part if found is None else found.union(part)
    if found is None:
        found = rows.sparkSession.createDataFrame([], "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "id", "score")


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = top_scores(rows, rows.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
