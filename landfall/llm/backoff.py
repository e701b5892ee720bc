"""Language-model scores of texts from a weighted backoff automaton.

Counts of words and word n-grams come from Spark, and every n-gram that occurs
twice belongs to the model, however large the corpus.  An arc reads a word at its
smoothed probability, and where a state has no arc for the next word, its failure
arc leads to a shorter history at the cost of the backoff weight.

The most frequent n-grams are kept in every task as states and arcs, which read many
texts side by side.  The other n-grams and the rare words stay in
stored tables.  What an arc changes about a text's score depends on its n-gram
alone, so these changes are joined to the texts and added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.staging import remove_staged, staged_parts
from landfall.llm.texts import SPACED, annotated, hash_order, mixed, paired, remainder, slices, unpaired, word_groups

ORDER = 3
# An n-gram belongs to the model from this count on.
LEAST_COUNT = 2
# Most words kept in every task, and the number of n-grams of one order at most.
KEPT_WORDS = 1 << 19
KEPT_GRAMS = 1 << 17
# N-grams are counted and looked up in shares of all hashes, one after another, which bounds what is on disk at once.
SHARE_BITS = 2
SHARES = 1 << SHARE_BITS
# About how many n-grams meet in one bucket.
BUCKET_GRAMS = 1 << 20
# About how many bytes of text a word takes, to estimate the number of words before they are counted.
WORD_BYTES = 6
DISCOUNT = 0.75
END = np.uint64(0)


class Grams(NamedTuple):
    """Frequent n-grams of one order, sorted by their hashes ``keys``.

    ``history`` and ``ending`` number the n-grams without the last and without the
    first word, ``word`` the last word.  ``chance`` and ``backoff`` are log10.
    """

    keys: np.ndarray
    history: np.ndarray
    ending: np.ndarray
    word: np.ndarray
    chance: np.ndarray
    backoff: np.ndarray


def _tokens(texts: list[bytes | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of each text and one end token behind them."""
    for first, last, hashes, bounds in word_groups(texts, SPACED):
        yield first, last, np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _located(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places of values in a sorted table, -1 for those that it lacks."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _grams(words: np.ndarray, bounds: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Size, places of the last words, hashes of both shorter parts, and hashes of all n-grams from two words on."""
    depth = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    whole = words
    for size in range(2, order + 1):
        places = np.flatnonzero(depth >= size - 1)
        first, last = whole[places - 1], whole[places]
        keys = paired(first, last)
        whole = np.zeros(len(words), np.uint64)
        whole[places] = keys
        yield size, places, first, last, keys


def _share(key: str) -> Column:
    """The share of all hashes that a hash belongs to."""
    return F.shiftrightunsigned(key, 64 - SHARE_BITS)


def _bucket_bits(tokens: int, order: int) -> int:
    """How many leading bits of a hash number its bucket, for buckets of bounded size."""
    return min(SHARE_BITS + (order * tokens // (BUCKET_GRAMS << SHARE_BITS)).bit_length(), 31)


def _in_share(keys: np.ndarray, share: int) -> np.ndarray:
    """Places of the hashes that belong to one share."""
    return np.flatnonzero(keys >> np.uint64(64 - SHARE_BITS) == share)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))


def _bucketed(bits: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Entries in the order of their buckets, packed by bucket: (bucket, bytes of the keys and of each column)."""
    buckets = keys >> np.uint64(64 - bits)
    starts = _runs(buckets)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        yield int(buckets[start]), [column[start:end].tobytes() for column in (keys, *columns)]


def _unpacked(table: pa.Table, name: str, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def gram_counts(texts: DataFrame, share: int, tokens: int, order: int = ORDER, least: int = LEAST_COUNT) -> DataFrame:
    """The words of one share, and its n-grams from two words on that occur at least ``least`` times.

    ``key`` is the n-gram's hash, ``first`` and ``last`` are those of the n-gram
    without its last and without its first word (no meaning for single words).  Each
    group of texts sends its distinct n-grams packed by bucket, not as rows.
    """
    bits = _bucket_bits(tokens, order)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in slices(batches, 0):
            for _, _, words, bounds in _tokens(batch):
                every = [(1, words, words), *((size, first, keys) for size, _, first, _, keys in _grams(words, bounds, order))]
                for size, first, keys in every:
                    inside = _in_share(keys, share)
                    inside = inside[hash_order(keys[inside])]
                    keys = keys[inside]
                    starts = _runs(keys)
                    counts = np.diff(starts, append=len(keys))
                    for bucket, packed in _bucketed(bits, keys[starts], first[inside[starts]], counts):
                        yield pa.RecordBatch.from_pylist([dict(zip(("size", "bucket", "keys", "first", "n"), (size, bucket, *packed)))], sent)

    def merge(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        keys, first, counts = _unpacked(table, "keys"), _unpacked(table, "first"), _unpacked(table, "n", np.int64)
        order = hash_order(keys)
        keys = keys[order]
        starts = _runs(keys)
        counts = np.add.reduceat(counts[order], starts)
        kept = counts >= (least if size > 1 else 1)
        keys, first = keys[starts[kept]], first[order[starts[kept]]]
        columns = [np.full(len(keys), size, np.int32), *(part.view(np.int64) for part in (keys, first, unpaired(keys, first))), counts[kept]]
        return pa.table([pa.array(column) for column in columns], names=["size", "key", "first", "last", "n"])

    sent = pa.schema([("size", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("first", pa.binary()), ("n", pa.binary())])
    packed = texts.mapInArrow(count, "size int, bucket int, keys binary, first binary, n binary")
    return packed.groupBy("size", "bucket").applyInArrow(merge, "size int, key long, first long, last long, n long")


def model_levels(grams: DataFrame, total: int, order: int = ORDER, discount: float = DISCOUNT) -> list[DataFrame]:
    """Stored tables of the words and of the n-grams of each order, with interpolated absolute discounting.

    ``chance`` is the probability of the last word after the others, ``left`` what
    the n-gram as a history leaves to shorter ones, and ``change`` the log10 of
    ``left`` and of the factor by which ``chance`` exceeds the probability without
    this n-gram.  The probabilities of all words after any history sum to one.
    """
    levels: list[DataFrame] = []

    def level(size: int, half: int) -> DataFrame:
        own = grams.where((F.col("size") == size) & (F.shiftrightunsigned("key", 63) == half)).select("key", "first", "last", "n")
        if levels:
            histories = levels[-1].where("left < 1").select(F.col("key").alias("first"), F.col("n").alias("seen"), "left")
            # What an n-gram ends with occurs at least as often.
            endings = levels[-1].where(F.col("n") >= LEAST_COUNT).select(F.col("key").alias("last"), F.col("chance").alias("shorter"))
            lower = F.col("left") * F.col("shorter")
            chance = (F.col("n") - discount) / F.col("seen") + lower
            made = own.join(histories, "first").join(endings, "last").select("key", "n", chance.alias("chance"), (chance / lower).alias("gain"))
        else:
            made = own.select("key", "n", ((F.col("n") + 1) / F.lit(float(total))).alias("chance"), F.lit(1.0).alias("gain"))
        left = F.lit(1.0)
        if size < order:
            continued = grams.where((F.col("size") == size + 1) & (F.shiftrightunsigned("first", 63) == half)).groupBy(F.col("first").alias("key"))
            made = made.join(continued.agg(F.sum(F.col("n") - discount).alias("used")), "key", "left")
            left = F.greatest(1 - F.coalesce("used", F.lit(0.0)) / F.col("n"), F.lit(1e-12))
        return made.select("key", "n", "chance", left.alias("left"), (F.log10("gain") + F.log10(left)).alias("change"))

    for size in range(1, order + 1):
        # Half of the hashes at a time, which bounds what is shuffled at once.
        levels.append(staged_parts(grams.sparkSession, [level(size, half) for half in (0, 1)], f"model-{size}")[0])
    return levels


def frequent_count(counts: DataFrame, limit: int = KEPT_WORDS) -> float:
    """The least power of two that at most ``limit`` words reach."""
    power = F.floor(F.log2("n")).cast("int")
    least, held = 64, 0
    for level in sorted(counts.groupBy(power.alias("power")).agg(F.count("*").alias("words")).collect(), reverse=True):
        held += level.words
        if held > limit:
            break
        least = level.power
    return 2.0**least


def frequent_grams(level: DataFrame, least: float, grams: DataFrame | None = None, lower: Grams | None = None) -> Grams:
    """The n-grams of a level that occur at least ``least`` times; ``grams`` has their parts, which must be in ``lower``."""
    kept = level.where(F.col("n") >= least).select("key", "chance", "left")
    if grams is not None:
        kept = kept.join(grams.where(F.col("n") >= least).select("key", "first", "last"), "key")
    kept = kept.toArrow()
    keys = kept["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    chance, left = (np.log10(kept[name].to_numpy()[order]) for name in ("chance", "left"))
    if lower is None:
        none = np.zeros(len(keys), np.int64)
        return Grams(keys[order], none, none, np.arange(len(keys)), chance, left)
    first, last = (kept[name].to_numpy().view(np.uint64) for name in ("first", "last"))
    ending = _located(last[order], lower.keys)
    return Grams(keys[order], _located(first[order], lower.keys), ending, lower.word[ending], chance, left)


class Automaton(NamedTuple):
    """State 0 knows no history; ``after`` has the state behind each single word.

    The sorted ``arcs`` (state << 32 | word) read a word at log10 probability
    ``chance`` and lead to the state ``following``; without an arc, ``failure`` has
    the state to go on from and ``backoff`` its cost.
    """

    arcs: np.ndarray
    chance: np.ndarray
    following: np.ndarray
    failure: np.ndarray
    backoff: np.ndarray
    after: np.ndarray


def build_automaton(orders: list[Grams]) -> Automaton:
    """States for all histories among the kept words and n-grams, arcs for the n-grams."""
    failure, backoff, count = [np.zeros(1, np.int64)], [np.zeros(1)], 1
    arcs, chance = [np.zeros(0, np.int64)], [np.zeros(0)]
    states: list[np.ndarray] = []  # for each gram, the state of its longest end that is a history
    for grams in orders:
        shorter = states[-1][grams.ending] if states else np.zeros(len(grams.keys), np.int64)
        used = np.flatnonzero(grams.backoff < 0)
        state = shorter.copy()
        state[used] = count + np.arange(len(used))
        count += len(used)
        failure.append(shorter[used])
        backoff.append(grams.backoff[used])
        if states:
            arcs.append((states[-1][grams.history] << 32) | grams.word)
            chance.append(grams.chance)
        states.append(state)
    keys = np.concatenate(arcs)
    order = np.argsort(keys)
    following = np.concatenate([arcs[0], *states[1:]])
    return Automaton(keys[order], np.concatenate(chance)[order], following[order], np.concatenate(failure), np.concatenate(backoff), states[0])


def read_words(automaton: Automaton, single: np.ndarray, words: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """The log10 probability at which the automaton reads each word; -1 stands for a word it lacks.

    All texts (at ``starts``) are read side by side.  The state before a word depends
    on the few words before it alone: after each round, histories are a word longer.
    """
    known = words >= 0
    alone = np.zeros(len(words))
    alone[known] = single[words[known]]
    state = np.zeros(len(words), np.int64)
    state[known] = automaton.after[words[known]]
    behind, read = state, alone  # without any history
    for _ in range(1, order):
        before = np.concatenate([[0], state[:-1]])
        before[starts] = 0
        state, read, cost = behind.copy(), alone.copy(), np.zeros(len(words))
        places = np.flatnonzero(before)
        before = before[places]
        while len(places):
            arc = _located((before << 32) | words[places], automaton.arcs)
            found = arc >= 0
            read[places[found]] = automaton.chance[arc[found]]
            state[places[found]] = automaton.following[arc[found]]
            places, before = places[~found], before[~found]
            cost[places] += automaton.backoff[before]
            before = automaton.failure[before]
            places, before = places[before > 0], before[before > 0]
        read += cost
    return read


def _reader(orders: list[Grams]):
    automaton = build_automaton(orders)
    single = orders[0].chance

    def score(texts: list[bytes | None]) -> dict[str, object]:
        sizes, known = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        plain, scores = np.zeros(len(texts)), np.zeros(len(texts))
        for first, last, words, bounds in _tokens(texts):
            at = _located(words, orders[0].keys)
            starts = bounds[:-1]
            sizes[first:last] = np.diff(bounds)
            known[first:last] = np.add.reduceat(at >= 0, starts, dtype=np.int64)
            plain[first:last] = np.add.reduceat(np.where(at >= 0, single[at] if len(single) else 0.0, 0.0), starts)
            scores[first:last] = np.add.reduceat(read_words(automaton, single, at, starts, len(orders)), starts)
        return {"n_tokens": sizes, "known": known, "plain": plain, "score": scores, "text": texts}

    return score


def rare_changes(texts: DataFrame, entries: DataFrame, kept: list[np.ndarray], share: int, tokens: int) -> DataFrame:
    """What the words and n-grams of one share that are not in ``kept`` add to each text (``row``, ``text``).

    ``kept`` has sorted hashes for each order.  Texts send their hashes packed by
    bucket, where they meet the ``entries`` of the model (``key``, ``word``,
    ``plain``, ``change``).
    """
    bits = _bucket_bits(tokens, len(kept))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in slices(batches, 1):
            rows = part.column(0).to_numpy()
            for start, _, words, bounds in _tokens(batch):
                owner = np.repeat(rows[start : start + len(bounds) - 1], np.diff(bounds))
                every = [(np.arange(len(words)), words), *((places, keys) for _, places, _, _, keys in _grams(words, bounds, len(kept)))]
                for (places, keys), known in zip(every, kept):
                    inside = _in_share(keys, share)
                    inside = inside[_located(keys[inside], known) < 0]
                    # Rows stay in order inside a bucket, which packs them closer.
                    buckets = (keys[inside] << np.uint64(SHARE_BITS)) >> np.uint64(64 + SHARE_BITS - bits)
                    inside = inside[np.argsort(buckets.astype(np.uint16) if bits - SHARE_BITS <= 16 else buckets, kind="stable")]
                    for bucket, packed in _bucketed(bits, keys[inside], owner[places[inside]]):
                        yield pa.RecordBatch.from_pylist([dict(zip(("bucket", "keys", "rows"), (bucket, *packed)))], sent)

    def add(asked: pa.Table, model: pa.Table) -> pa.Table:
        keys, rows = _unpacked(asked, "keys"), _unpacked(asked, "rows", np.int64)
        table = model["key"].to_numpy().view(np.uint64)
        order = hash_order(table)
        at = _located(keys, table[order])
        rows, at = rows[at >= 0], order[at[at >= 0]]
        order = hash_order(mixed(rows.view(np.uint64)))
        rows, at = rows[order], at[order]
        starts = _runs(rows)
        sums = [np.add.reduceat(model[name].to_numpy()[at], starts) if len(rows) else np.zeros(0) for name in ("word", "plain", "change")]
        return pa.table([pa.array(rows[starts]), *map(pa.array, sums)], names=["row", "seen", "plain", "change"])

    sent = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("rows", pa.binary())])
    asked = texts.mapInArrow(send, "bucket int, keys binary, rows binary").groupBy("bucket")
    own = entries.where(_share("key") == share).withColumn("bucket", F.shiftrightunsigned("key", 64 - bits).cast("int"))
    found = asked.cogroup(own.groupBy("bucket")).applyInArrow(add, "row long, seen double, plain double, change double")
    return found.groupBy("row").agg(*[F.sum(name).alias(name) for name in ("seen", "plain", "change")])


def score_texts(documents: DataFrame, training: DataFrame, keep: list[str], order: int = ORDER) -> DataFrame:
    """Log10 probabilities of all texts under a model of the texts of ``training``.

    Returns ``keep`` and ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (single words, add-one) and ``score`` (the automaton).  Null
    and empty texts consist of the end token alone.
    """
    spark, texts = documents.sparkSession, training.select("text")
    held = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    grams, grams_path = staged_parts(spark, (gram_counts(texts, share, held // WORD_BYTES, order) for share in range(SHARES)), "gram-counts")
    counts = grams.where("size = 1")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = tokens + distinct + 1
    levels = model_levels(grams, total, order)
    orders = [frequent_grams(levels[0], frequent_count(counts))]
    for size, level in enumerate(levels[1:], 2):
        # No more than KEPT_GRAMS can be as frequent, and their parts are too.
        orders.append(frequent_grams(level, max(LEAST_COUNT, tokens / KEPT_GRAMS), grams.where(F.col("size") == size), orders[-1]))
    remove_staged(spark, grams_path)
    fields = "n_tokens long, known long, plain double, score double, text binary"
    read = annotated(documents, "text", keep, "read", fields, lambda: _reader(orders))
    read, _ = staged_parts(spark, [read.withColumn("row", F.monotonically_increasing_id())], "read-texts")
    # What each word or n-gram outside the automaton adds to both scores.
    entries = levels[0].select("key", F.lit(1.0).alias("word"), F.log10("chance").alias("plain"), "change")
    for level in levels[1:]:
        entries = entries.unionAll(level.select("key", F.lit(0.0), F.lit(0.0), "change"))
    kept = [grams.keys for grams in orders]
    stored = read.select("row", F.col("read.text").alias("text"))
    rare, _ = staged_parts(spark, (rare_changes(stored, entries, kept, share, tokens) for share in range(SHARES)), "rare-changes")
    rare = rare.groupBy("row").agg(F.sum("seen").cast("long").alias("seen"), F.sum("plain").alias("plain"), F.sum("change").alias("change"))
    both = read.join(rare, "row", "left")
    known = F.col("read.known") + F.coalesce("seen", F.lit(0))
    unseen = (F.col("read.n_tokens") - known) * F.lit(-math.log10(total))
    added = F.coalesce("plain", F.lit(0.0)) + unseen
    return both.select(
        *[F.col(f"`{name}`") for name in keep],
        F.col("read.n_tokens").alias("n_tokens"),
        known.alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("read.plain") + added).alias("base_score"),
        (F.col("read.score") + added + F.coalesce("change", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned outside a held-out seventh."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_texts(documents, documents.where(remainder("doc_id", 7) != 2), ["doc_id"])
    return scored.withColumn("held_out", remainder("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
