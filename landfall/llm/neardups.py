"""Near-duplicate documents by MinHash bands, odd sketches and full word shingles.

1. Every text becomes the set of its word shingles.  Texts with equal sets are
   one class from here on, however many copies there are.
2. Bands of MinHash values put similar sets into common buckets.
3. An odd sketch folds a set's MinHash samples into a bitmap of parities; the set
   bits of two bitmaps' XOR estimate the similarity.  Sketches split buckets into
   clusters that are surely wide enough.
4. Inside a cluster, the full sets decide which texts are linked.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.buckets import in_blocks
from landfall.llm.components import component_labels
from landfall.llm.staging import sized, staged
from landfall.llm.texts import SPACED, annotated, mixed, paired, word_groups

# Two sets of similarity 0.8 share a band of 4 values with probability 0.41, so 16
# bands miss 2 pairs in 10,000; at 0.85 they miss 1 in 100,000.
BANDS = 16
BAND_VALUES = 4
SAMPLES = 512
SKETCH_BITS = 1024
# Shingles that one comparison task holds of a cluster, and in all.
BLOCK_SHINGLES = 1 << 19


class Rule(NamedTuple):
    """Words per shingle, and the least similarity of linked texts in percent."""

    words: int
    percent: int


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    rolled = hashes
    for step in range(1, words):
        rolled = paired(rolled[: len(hashes) - step], hashes[step:])
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= words:
            found = np.sort(rolled[begin : end - words + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif end > begin:
            whole = hashes[begin : begin + 1]
            for place in range(begin + 1, end):
                whole = paired(whole, hashes[place : place + 1])
            sets.append(mixed(whole + np.uint64(end - begin)))
        else:
            sets.append(hashes[:0])
    return sets


def band_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One bucket key per band for each of the sets that begin at ``starts``."""
    numbers = mixed(np.arange(1, 2 * BANDS * BAND_VALUES + 1, dtype=np.uint64)).reshape(-1, 2)
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for flip, factor in numbers[band * BAND_VALUES : (band + 1) * BAND_VALUES]:
            key = paired(key, np.minimum.reduceat((shingles ^ flip) * (factor | np.uint64(1)), starts))
        keys[:, band] = key
    return keys.view(np.int64)


def odd_sketches(shingles: np.ndarray, owner: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Parity bitmaps of each set's MinHash samples, as 64-bit words.

    The samples are the least shingle of every range of hashes; sorted sets have
    them at the start of each range.
    """
    part = shingles >> np.uint64(64 - SAMPLES.bit_length() + 1)
    sample = np.ones(len(shingles), bool)
    sample[1:] = part[1:] != part[:-1]
    sample[starts] = True
    bit = mixed(shingles[sample] + np.uint64(1)) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    counts = np.bincount(owner[sample] * SKETCH_BITS + bit.astype(np.int64), minlength=len(starts) * SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool).reshape(len(starts), -1), axis=1).view(np.int64)


def _sketcher(rule: Rule):
    def sketch(texts: list[bytes | None]) -> dict[str, object]:
        sizes = np.zeros(len(texts), np.int64)
        names, bands, sketches = ([None] * len(texts) for _ in range(3))
        for first, last, hashes, bounds in word_groups(texts, SPACED):
            sets = shingle_sets(hashes, bounds, rule.words)
            lengths = np.array([len(found) for found in sets])
            sizes[first:last] = lengths
            full = np.flatnonzero(lengths)
            if not len(full):
                continue
            shingles = np.concatenate(sets)
            starts = np.concatenate([[0], np.cumsum(lengths[full])[:-1]])
            owner = np.repeat(np.arange(len(full)), lengths[full])
            found = zip((full + first).tolist(), band_keys(shingles, starts), odd_sketches(shingles, owner, starts))
            for row, keys, bits in found:
                names[row] = xxhash.xxh3_128_digest(sets[row - first].tobytes())
                bands[row], sketches[row] = keys, bits
        return {"n_shingles": sizes, "same": names, "bands": bands, "sketch": sketches}

    return sketch


def sketched(documents: DataFrame, key: str, text: str, rule: Rule) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (a digest of the set), ``bands`` and ``sketch`` of every text."""
    fields = "n_shingles long, same binary, bands array<long>, sketch array<long>"
    found = annotated(documents, text, [key], "made", fields, lambda: _sketcher(rule))
    return found.select(F.col(f"`{key}`").alias("id"), "made.*")


def similarity(one: Column, other: Column, sizes: Column) -> Column:
    """Similarity estimated from two odd sketches; ``sizes`` is the sum of both sets' sizes."""
    differing = F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    odd = -SKETCH_BITS / 2 * F.log(F.greatest(1 - 2 * differing / SKETCH_BITS, F.lit(0.001)))
    # Ranges of hashes that either set reaches, for sets that overlap by about 0.7.
    reached = SAMPLES * (1 - F.exp(-sizes / 1.7 / SAMPLES))
    return 1 - odd / 2 / reached


def _comparer(rule: Rule):
    """Links between sets of a bucket whose sketches look similar enough, with some tolerance."""
    least = rule.percent / 100 - 0.12

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key", "ascending"), ("one", "ascending"), ("other", "ascending"), ("id", "ascending")])
        key, one, other, ids, sizes = (group[name].to_numpy() for name in ("key", "one", "other", "id", "n_shingles"))
        sketches = group["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        turns = np.flatnonzero((np.diff(key, prepend=key[0] - 1) != 0) | (np.diff(one, prepend=-1) != 0) | (np.diff(other, prepend=-1) != 0))
        found = [(ids[:0], ids[:0])]
        for begin, end in zip(turns.tolist(), [*turns[1:].tolist(), len(ids)]):
            names, bits, size = ids[begin:end], sketches[begin:end], sizes[begin:end]
            root = np.arange(end - begin)
            for turn in range(end - begin):
                if not root.any():
                    break
                differing = np.bitwise_count(bits ^ bits[turn]).sum(1, dtype=np.int64)
                odd = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differing / SKETCH_BITS, 0.001))
                near = 1 - odd / 2 / (SAMPLES * (1 - np.exp(-(size + size[turn]) / 1.7 / SAMPLES))) >= least
                roots = np.unique(root[near])
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
            linked = root != np.arange(end - begin)
            found.append((names[linked], names[root[linked]]))
        return pa.table({"id": np.concatenate([x[0] for x in found]), "pivot": np.concatenate([x[1] for x in found])})

    return compare


def candidate_clusters(sets: DataFrame, rule: Rule) -> DataFrame:
    """Clusters that hold every pair of similar sets found in a common bucket: ``id``, ``cluster``.

    In each bucket, sets are compared with one pivot.  Those at least half alike
    join it.  By the triangle inequality of the Jaccard distance, only sets that
    are not much closer than that can have a linked partner that did not join;
    they try the next pivot.  This settles tight groups of any size in a few
    rounds; once a round settles less than half, the rest are compared in pairs.
    """
    joins = 0.5
    stays = joins + (1 - rule.percent / 100) + 0.1
    entries = sets.select(F.explode("bands").alias("key"), "id")
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    entries = staged(entries.join(crowded, "key"), "band-entries")
    sketches = sets.select("id", "n_shingles", "sketch")
    links, left = None, entries.count()
    while True:
        pivots = entries.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
        met = entries.join(pivots, "key").where("id != pivot")
        pairs = met.select("id", "pivot").distinct().join(sketches, "id")
        other = sketches.select(F.col("id").alias("pivot"), F.col("sketch").alias("its_sketch"), F.col("n_shingles").alias("its_size"))
        pairs = pairs.join(other, "pivot").select("id", "pivot", similarity(F.col("sketch"), F.col("its_sketch"), F.col("n_shingles") + F.col("its_size")).alias("like"))
        pairs = staged(pairs, "band-pairs")
        joined = pairs.where(F.col("like") >= joins).select("id", "pivot")
        links = joined if links is None else links.union(joined)
        rest = pairs.where(F.col("like") < stays).select("id", "pivot")
        entries = staged(met.join(rest, ["id", "pivot"]).select("key", "id"), "band-entries")
        before, left = left, entries.count()
        if 2 * left > before or not left:
            break
    if left:
        met = in_blocks(entries).join(sketches, "id")
        alike = met.groupBy("group").applyInArrow(_comparer(rule), "id long, pivot long")
        links = links.union(staged(alike.distinct(), "sketch-links"))
    roots = staged(component_labels(links, "id", "pivot"), "clusters")
    heads = roots.select(F.col("root").alias("id"), F.col("root").alias("cluster")).distinct()
    return roots.select(F.col("node").alias("id"), F.col("root").alias("cluster")).union(heads)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set of each one's component, linking sets of enough similarity.

    One set at a time is counted against all others at once, until all are
    connected or each had its turn.
    """
    sizes = np.array([len(found) for found in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    mark = np.zeros(codes.max() + 1, np.int32)
    root = np.arange(len(sets))
    for turn, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
        if not root.any():
            break
        own = codes[start : start + size]
        mark[own] = 1
        common = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        near = 100 * common >= percent * (sizes + size - common)
        roots = np.unique(root[near])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return root


def _verifier(rule: Rule):
    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by([("task", "ascending"), ("id", "ascending")])
        tasks, ids = group["task"].to_numpy(), group["id"].to_numpy()
        sets: list[np.ndarray] = []
        for _, _, hashes, bounds in word_groups(group["text"].cast(pa.binary()).to_pylist(), SPACED):
            sets += shingle_sets(hashes, bounds, rule.words)
        cuts = np.flatnonzero(np.diff(tasks, prepend=tasks[0] - 1)).tolist()
        found = [(ids[begin:end], ids[begin:end][linked_sets(sets[begin:end], rule.percent)]) for begin, end in zip(cuts, [*cuts[1:], len(ids)]) if end - begin > 1]
        parts = [np.concatenate(part) for part in zip(*found)] or [ids[:0]] * 2
        keep = parts[0] != parts[1]
        return pa.table({"id": parts[0][keep], "root": parts[1][keep]})

    return verify


def verified_links(members: DataFrame, tasks: DataFrame, rule: Rule) -> DataFrame:
    """Links inside every task, from the full texts of its members: ``id``, ``root``.

    ``members`` has ``id``, ``text`` and ``n_shingles``; ``tasks`` has ``id`` and ``task``.
    """
    dealt = tasks.join(members, "id")
    groups = tasks.join(members.select("id", "n_shingles"), "id").agg(F.sum("n_shingles")).first()[0] or 0
    group = F.pmod(F.xxhash64("task", F.lit(1)), F.lit(groups // BLOCK_SHINGLES + 1))
    return staged(dealt.withColumn("group", group).groupBy("group").applyInArrow(_verifier(rule), "id long, root long"), "text-links")


def cluster_links(members: DataFrame, rule: Rule) -> DataFrame:
    """All connections between the texts of each cluster: ``id``, ``root``.

    ``members`` is a stored table with ``id``, ``cluster``, ``n_shingles`` and
    ``text``.  A large cluster is cut into blocks.  Neighbouring blocks are
    compared first, which connects most of it.  What is not yet connected with
    the cluster's main part is then compared with every block.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.select("id", "cluster", "n_shingles").join(sizes, "cluster")
    placed = staged(placed.withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")).cast("int")), "cluster-blocks")
    near = F.array_distinct(F.array(F.col("block"), F.pmod(F.col("block") + 1, F.col("blocks"))))
    task = lambda *parts: F.xxhash64("cluster", *parts)
    first = placed.select("id", F.explode(near).alias("at"), "cluster").select("id", task("at").alias("task"))
    links = verified_links(members, first, rule)
    # Up to three blocks, neighbours are all there is.
    large = placed.where("blocks > 3")
    if large.isEmpty():
        return links
    roots = component_labels(links, "id", "root")
    labelled = large.join(roots, F.col("id") == F.col("node"), "left").withColumn("part", F.coalesce("root", "id")).drop("node", "root")
    labelled = staged(labelled, "cluster-parts")
    parts = labelled.groupBy("cluster", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("cluster").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    labelled = labelled.join(main, "cluster").withColumn("apart", F.col("part") != F.col("main"))
    shares = labelled.where("apart").groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("shares"))
    labelled = labelled.join(shares, "cluster").withColumn("share", F.pmod(F.xxhash64("id", F.lit(3)), F.col("shares")).cast("int"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    all_blocks = labelled.withColumn("with", every("shares")).select("id", task("block", "with").alias("task"))
    outside = labelled.where("apart").withColumn("with", every("blocks")).select("id", task("with", "share").alias("task"))
    return links.union(verified_links(members, all_blocks.union(outside).distinct(), rule))


def near_duplicates(documents: DataFrame, key: str, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate texts: ``key``, ``n_shingles`` and ``component_id`` for every document.

    Texts are linked if their sets of word shingles overlap by at least ``percent``
    of their union; ``component_id`` is the smallest key that links lead to.
    ``key`` must be an integer column.  Null, empty and blank texts have no
    shingles and are linked with nothing.
    """
    rule = Rule(words, percent)
    documents = documents.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    sketches = staged(sketched(documents, "id", "text", rule), "sketches")
    full = sketches.where("n_shingles > 0 and id is not null")
    classes = staged(full.groupBy("same").agg(F.min("id").alias("head"), F.count("*").alias("copies")), "text-classes")
    heads = classes.select(F.col("head").alias("id"))
    sets = staged(full.join(heads, "id").dropDuplicates(["id"]), "text-sets")
    clusters = staged(candidate_clusters(sets, rule), "text-clusters")
    members = clusters.join(sets.select("id", "n_shingles"), "id")
    texts = documents.where("id is not null").join(sized(members), "id").dropDuplicates(["id"])
    links = cluster_links(staged(texts, "cluster-texts"), rule)
    roots = component_labels(links, "id", "root")
    known = classes.join(roots, F.col("head") == F.col("node"), "left").where("copies > 1 or root is not null")
    known = known.select(F.col("same"), F.coalesce("root", "head").alias("component"))
    return sketches.select("id", "n_shingles", "same").join(known, "same", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: of each near-duplicate group, keep the document with the smallest id."""
    found = near_duplicates(documents, "doc_id")
    dropped = found.where("doc_id != component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in documents.columns])
