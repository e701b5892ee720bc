"""Whitening of embeddings with components found by spectral divide-and-conquer.

The covariance is summed over partitions in Spark; only this square matrix, as wide
as a vector, comes to the driver.  There the polar factor of the shifted covariance
gives the projector onto all directions of more than average variance, which splits
the space in two.  Splitting goes on until every part is a single component.  The
components are sent to all tasks, which project their own vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.llm.staging import staged
from landfall.llm.texts import free_name

COMPONENTS = 4
SCALE = 256
_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps on QR factors.

    For a symmetric matrix it has the same eigenvectors, and the signs of its
    eigenvalues.  An eigenvalue of zero may give any value between -1 and 1.
    """
    size = len(matrix)
    now = matrix / np.linalg.norm(matrix)
    try:
        low = min(1.0, max(_EPS / 4, 0.9 / np.linalg.norm(np.linalg.inv(now))))
    except np.linalg.LinAlgError:  # a singular matrix starts from the rounding error
        low = _EPS / 4
    for _ in range(12):
        square = low * low
        third = (4 * (1 - square) / square**2) ** (1 / 3)
        root = np.sqrt(1 + third)
        a = root + np.sqrt(8 - 4 * third + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(c) * now, np.eye(size)]))[0], 2)
        new = b / c * now + (a - b / c) / np.sqrt(c) * upper @ lower.T
        new = (new + new.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        moved, now = np.linalg.norm(new - now), new
        if abs(1 - low) < 4 * _EPS and moved < np.cbrt(4 * _EPS):
            break
    return now


def principal_components(matrix: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Directions of equal variance may come in any rotation.
    """
    most = len(matrix) if most is None else min(most, len(matrix))
    scale = np.linalg.norm(matrix)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    parts = [np.eye(len(matrix))]  # bases of subspaces, that of the greatest variances last
    while parts and len(values) < most:
        basis = parts.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        size, mean = len(inner), np.trace(inner) / len(inner)
        shifted = inner - mean * np.eye(size)
        if size == 1 or np.linalg.norm(shifted) <= 4 * size * _EPS * scale:
            order = np.argsort(-np.diag(inner), kind="stable")
            values += np.diag(inner)[order].tolist()
            vectors += list(basis[:, order].T)
            continue
        # An eigenvalue at the border belongs to neither side; the border then moves into the gap beside it.
        for move in (0, 1e-3, -1e-3, 1e-2, -1e-2, 0.1, -0.1):
            projector = (np.eye(size) + polar_factor(shifted - move * np.linalg.norm(shifted) / size * np.eye(size))) / 2
            rank = round(float(np.trace(projector)))
            if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
                break
        else:
            raise ArithmeticError("no border between the variances of a subspace was found")
        drawn = np.random.default_rng(size).normal(size=(size, size))
        chosen = np.linalg.qr(projector @ drawn[:, :rank])[0]
        chosen = np.linalg.qr(projector @ chosen)[0]
        whole = np.linalg.qr(np.hstack([chosen, drawn[:, rank:]]))[0]
        parts += [basis @ whole[:, rank:], basis @ whole[:, :rank]]
    found = np.array(vectors[:most]).reshape(-1, len(matrix)).T
    return np.array(values[:most]), found


class Whitening(NamedTuple):
    """What tasks need to whiten vectors: small arrays as wide as a vector."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors on the components, each scaled to a variance of one; NaN where there is no variance."""
        scales = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.nan)
        return (vectors - self.sums / self.count) @ self.components / scales


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum."""

    def partial(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "sums": [_matrix(batch.column(0), width).sum(axis=0)]})

    entries = vectors.mapInArrow(partial, "rows long, sums array<long>").select("rows", F.posexplode("sums"))
    found = entries.groupBy("pos").agg(F.sum("rows").alias("rows"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")).collect()
    return found[0].rows, [int(row["sum"]) for row in sorted(found)]


def covariance(vectors: DataFrame, width: int, count: int, values: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance of ``size`` centred values of every vector.

    Every task sends one small matrix, and these are added up row by row.  What
    rounding left of the values' mean is taken out.
    """

    def partial(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            made = values(_matrix(batch.column(0), width))
            total[:, 0] += made.sum(axis=0)
            total[:, 1:] += made.T @ made
        yield pa.RecordBatch.from_pydict({"row": np.arange(size), "entries": list(total)})

    def added(rows: pa.Table) -> pa.Table:
        total = _matrix(rows["entries"].combine_chunks(), size + 1).sum(axis=0)
        return pa.table({"row": rows["row"][:1], "entries": [total]})

    schema = "row long, entries array<double>"
    rows = vectors.mapInArrow(partial, schema).groupBy("row").applyInArrow(added, schema).collect()
    table = np.array([row.entries for row in sorted(rows)])
    return table[:, 1:] / count - np.outer(table[:, 0], table[:, 0]) / count**2


class Whitening(NamedTuple):
    """What tasks need to whiten vectors: arrays no larger than a few vectors."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors on the components, each scaled to a variance of one; NaN where there is no variance."""
        scales = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.nan)
        return (vectors - np.array(self.sums, float) / self.count) @ self.components / scales

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance of ``count`` times each vector from the sum, exact; null where it exceeds a long."""
        most = self.count * float(np.abs(vectors).max(initial=0)) + max(map(abs, map(float, self.sums)), default=0)
        whole = vectors if most**2 * len(self.sums) < 2**62 else vectors.astype(object)
        away = whole * self.count - np.array(self.sums, whole.dtype)
        return [value if value < 2**63 else None for value in (away * away).sum(axis=1).tolist()]


def fit(vectors: DataFrame, width: int, components: int) -> Whitening:
    """Fit to a stored table of one column, which holds at least one vector of ``width`` integers.

    ``identity_error`` is measured on the same vectors: the largest absolute entry
    of the whitened covariance less the identity, over components with any variance.
    """
    count, sums = _sums(vectors, width)
    mean = np.array([value / count for value in sums])
    matrix = covariance(vectors, width, count, lambda rows: rows - mean, width)
    variances, found = principal_components(matrix, components)
    total = float(np.trace(matrix))
    # Less variance than the rounding error of the whole is none.
    variances = np.where(variances > 8 * width * _EPS * total, variances, 0.0)
    fitted = Whitening(count, sums, found, variances, variances / (total or 1.0), 0.0)
    some = np.flatnonzero(variances)
    if not len(some):
        return fitted
    off = covariance(vectors, width, count, lambda rows: fitted.project(rows)[:, some], len(some)) - np.eye(len(some))
    return fitted._replace(identity_error=float(np.abs(off).max()))


def whiten(frame: DataFrame, vector: str, components: int = COMPONENTS) -> DataFrame:
    """All columns of ``frame`` and a struct ``white``, for every row with a usable vector.

    Entries are scaled by 256 and rounded down.  ``white`` has ``n``, the number of
    distinct vectors, which alone are fitted; ``deviation``, the exact squared
    distance of n times the vector from the sum of all n; ``identity_error``; and
    ``components``, an array of ``component``, ``whitened`` and ``explained``, the
    share of the whole variance.  Components without variance have null
    ``whitened``; there are no more components than entries in a vector.  Left out
    are vectors that are null or empty, have an entry that is null, not finite or
    2^44 or more, or are of another length than most.  If there is a column
    ``white`` already, the new one gets an underscore.
    """
    usable = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) < 2**44, F.lit(False)))
    rows = frame.where(F.coalesce(usable & (F.size(vector) > 0), F.lit(False)))
    width = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = width["width"] if width else 0
    rows = rows.where(F.size(vector) == width)
    whole = F.transform(vector, lambda entry: F.floor(entry.cast("double") * SCALE))
    fitted = fit(staged(rows.select(whole.alias("whole")).distinct(), "distinct-vectors"), width, components) if width else None

    name, columns = free_name(frame, "white"), frame.columns
    added = "n long, deviation long, identity_error double, components array<struct<component: int, whitened: double, explained: double>>"
    schema = T.StructType([*frame.schema, T.StructField(name, T._parse_datatype_string(added))])
    kind = to_arrow_schema(schema).field(name).type

    def project(batches):
        for batch in batches:
            vectors = _matrix(batch.column(batch.num_columns - 1), width)
            white = fitted.project(vectors)
            number = white.shape[1]
            parts = [
                pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(white))),
                pa.array(white.ravel(), from_pandas=True),
                pa.array(np.tile(fitted.explained, len(white))),
            ]
            each = pa.StructArray.from_arrays(parts, fields=list(kind.field("components").type.value_type))
            offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * number)
            values = [
                pa.array([fitted.count] * len(white), pa.int64()), pa.array(fitted.deviations(vectors), pa.int64()),
                pa.array([fitted.identity_error] * len(white)), pa.ListArray.from_arrays(offsets, each, type=kind.field("components").type),
            ]
            struct = pa.StructArray.from_arrays(values, fields=list(kind))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], struct], names=[*columns, name])

    return rows.select("*", whole.alias(free_name(frame, "whole"))).mapInArrow(project, schema)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four components of greatest variance."""
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    rows = white.select("vec_id", "white.n", "white.deviation", "white.identity_error", F.explode("white.components").alias("part"))
    return rows.select("vec_id", "part.component", "n", "deviation", "part.whitened", "part.explained", "identity_error")
