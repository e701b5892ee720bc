"""Toxicity of texts: logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: every coordinate has its own learning
rate, and the L1 term keeps the weight of uninformative features at exactly
zero.  What remains is a small sparse vector that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.texts import ALPHANUMERIC, annotated, free_name, paired, remainder, word_groups

FEATURE_BITS = 20
# Words, neighbouring pairs, and pairs with one and two words skipped.
GAPS = (0, 1, 2, 3)
# Labelled documents used at most (in expectation), and how many one learner sees.
TRAINING_DOCUMENTS = 48_000
SHARD_DOCUMENTS = 6_000


class Weights(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    bias: float


def features(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature, text) of every n-gram and skip-gram inside each text, gap by gap."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for gap in GAPS:
        if gap:
            same = owner[gap:] == owner[:-gap]
            made, rows = paired(hashes[:-gap], hashes[gap:], gap)[same], owner[gap:][same]
        else:
            made, rows = hashes, owner
        yield (made >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), rows


def ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 2.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.1, passes: int = 5) -> np.ndarray:
    """Weights after ``passes`` over binary examples given as arrays of distinct features.

    The last weight is the bias, which carries no L1 penalty.
    """
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, l1)
    penalty[-1] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for found, label in zip(examples, labels):
            at = np.append(found, size - 1)
            weight = weights(at)
            error = 1.0 / (1.0 + np.exp(-np.clip(weight.sum(), -35.0, 35.0))) - label
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * weight
            n[at] = grown
    return weights(slice(None))


def _learn(shard: pa.Table) -> pa.Table:
    """One learner's weights; rows in a fixed order, so that reruns learn the same."""
    shard = shard.sort_by([("place", "ascending")])
    texts, labels = shard["text"].cast(pa.binary()).to_pylist(), shard["label"].to_numpy()
    examples: list[np.ndarray] = []
    for first, last, hashes, bounds in word_groups(texts, ALPHANUMERIC):
        keys = np.unique(np.concatenate([row << FEATURE_BITS | feature for feature, row in features(hashes, bounds)]))
        cuts = np.searchsorted(keys, np.arange(1, last - first) << FEATURE_BITS)
        examples.extend(part.astype(np.int32) for part in np.split(keys & ((1 << FEATURE_BITS) - 1), cuts))
    weights = ftrl(examples, labels)
    at = np.flatnonzero(weights)
    return pa.table({"feature": pa.array(at, pa.int32()), "weight": weights[at]})


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Weights:
    """Learn from documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most about ``limit`` labelled documents are used, chosen by a hash of
    their id.  They are dealt to learners of a fixed size whose weights are
    averaged.  Without labelled rows every score is one half.
    """
    labels = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    total = labels.count()
    part = min(1.0, limit / max(total, 1))
    place = F.xxhash64("doc_id", F.lit(1))
    chosen = labels.where(F.pmod(place, F.lit(1_000_000)) < int(part * 1_000_000)) if part < 1 else labels
    shards = max(1, round(min(total, limit) / SHARD_DOCUMENTS))
    examples = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = examples.select("text", "label", place.alias("place"), F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(shards)).alias("shard"))
    learned = examples.groupBy("shard").applyInArrow(_learn, "feature int, weight double")
    mean = learned.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toArrow()
    at, values = mean["feature"].to_numpy(), mean["weight"].to_numpy()
    bias = at == 1 << FEATURE_BITS
    return Weights(at[~bias], values[~bias].astype(np.float32), float(values[bias].sum()))


def _scorer(weights: Weights):
    table = np.zeros(1 << FEATURE_BITS, np.float32)
    table[weights.features] = weights.values

    def score(texts: list[bytes | None]) -> dict[str, object]:
        sums = np.full(len(texts), weights.bias)
        for first, last, hashes, bounds in word_groups(texts, ALPHANUMERIC):
            keys = [row[hit] << FEATURE_BITS | found[hit] for found, row in features(hashes, bounds) for hit in [table[found] != 0]]
            keys = np.unique(np.concatenate(keys))
            sums[first:last] += np.bincount(keys >> FEATURE_BITS, table[keys & ((1 << FEATURE_BITS) - 1)], minlength=last - first)
        return {"score": 1.0 / (1.0 + np.exp(-np.clip(sums, -35.0, 35.0)))}

    return score


def score(documents: DataFrame, weights: Weights, keep: list[str], text: str = "text", into: str = "toxicity") -> DataFrame:
    """The columns ``keep`` and a struct ``into`` with the ``score`` (0 to 1) of every text.

    Null and empty texts get the score of a text without any known feature.
    """
    return annotated(documents, text, keep, into, "score double", lambda: _scorer(weights))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = _labels(spark, folder).where(remainder("doc_id", 5) != 0)
    found = score(documents, train(documents, labels), ["doc_id"])
    value = F.col("toxicity.score")
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), value.alias("score"), (value >= 0.5).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: drop documents that are likelier toxic than not, keep all others whole."""
    name = free_name(documents, "toxicity")
    found = score(documents, train(documents, _labels(spark, folder)), documents.columns, into=name)
    return found.where(F.col(f"{name}.score") < 0.5).select(*[F.col(f"`{column}`") for column in documents.columns])
