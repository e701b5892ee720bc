"""Interleaving sources at target weights, with less than one block of deviation.

Every source is cut into blocks of about equal size.  As in proportionate-fair
scheduling, the k-th block of a source is released when the source has earned k
blocks by its weight and is due when it has earned k + 1.  In each turn the
released block with the earliest deadline goes next, which keeps every source
within one block of its share at any point of the mixture.

Weights are taken as given, so the order never repeats.  It is still worked out
in many places at once: each span of turns starts a little early, from the counts
that shares and deadlines suggest there.  Schedules by earliest deadline soon agree
wherever they start, and a span that doesn't begin as the one before it ended is
scheduled again from there.  So the order is that of one schedule from turn 0 on.

When a source has no blocks left, the others share its turns by their weights.
Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.staging import remove_earlier, sized, staged, staged_tables
from landfall.llm.texts import free_name

BLOCK_ROWS = 64
TURN = "mixture_turn"
# A source without a target gets one block beside so many of the others.
ROUND_BLOCKS = 256
# Without given weights, a source counts by this power of its size: large sources
# still lead, but small ones are heard more often than their size alone allows.
SIZE_POWER = 0.5

# Turns scheduled in one go, and turns by which a span starts early.
SPAN_TURNS = 1024
LEAD_TURNS = 256

# One clock drives all sources: a source earns its weight in blocks for each unit.
# A phase lasts until the next source runs out; ``turn`` is where it starts.
_PHASES = """
filter(
  transform(array_distinct(concat(array(0D), transform(members, m -> m.blocks / m.weight))), clock -> named_struct(
    'clock', clock,
    'turn', aggregate(members, 0D, (sum, m) -> sum + least(m.weight * clock, m.blocks)),
    'weight', aggregate(members, 0D, (sum, m) -> sum + if(m.blocks / m.weight > clock, m.weight, 0D)))),
  phase -> phase.weight > 0)
"""

# The clock after so many turns; it runs faster from phase to phase.
_CLOCK = "array_max(transform(phases, p -> p.clock + ({turn} - p.turn) / p.weight))"

# The turns from ``first`` up to ``until``: a fold over the clock at the end of each,
# which keeps how many blocks of each source are placed.
_TURNS = f"""
aggregate(
  transform(filter(sequence(first, until), turn -> turn > first), turn -> {_CLOCK.format(turn="turn")}),
  named_struct('placed', placed, 'turns', cast(array() as array<struct<member: int, block: bigint>>)),
  (now, clock) -> transform(array(array_min(transform(members, (m, i) -> named_struct(
      'wait', if(now.placed[i] >= m.blocks, 2, if(now.placed[i] < m.weight * clock * (1 - 1e-12D), 0, 1)),
      'due', (now.placed[i] + 1) / m.weight,
      'member', i,
      'block', now.placed[i])))), next -> named_struct(
    'placed', transform(now.placed, (n, i) -> if(i = next.member, n + 1, n)),
    'turns', concat(now.turns, array(named_struct('member', next.member, 'block', next.block)))))[0])
"""


def source_weights(documents: DataFrame, source: str, targets: dict[str, float] | None = None, round_blocks: int = ROUND_BLOCKS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per source: ``source``, its ``blocks``, and its ``weight`` in blocks, of ``round_blocks`` for all targets.

    Weights are not rounded.  A source without a target, or without a positive
    one, gets a weight of one block.
    """
    counted = documents.groupBy(F.col(f"`{source}`").cast("string").alias("source")).agg(F.count("*").alias("rows"))
    if targets is None:
        share = F.pow("rows", F.lit(SIZE_POWER))
    else:
        pairs = [F.lit(part) for name, target in targets.items() for part in (name, float(target))]
        share = F.coalesce(F.try_element_at(F.create_map(*pairs), F.coalesce("source", F.lit(""))), F.lit(0.0)) if pairs else F.lit(1.0)
    counted = counted.withColumn("share", F.greatest(share, F.lit(0.0)))
    total = counted.agg(F.sum("share").alias("all"))
    weight = F.when(F.col("share") > 0, F.col("share") / F.col("all") * round_blocks).otherwise(1.0)
    return counted.join(F.broadcast(total)).select("source", F.ceil(F.col("rows") / block_rows).alias("blocks"), weight.alias("weight"))


def _suggested(spans: DataFrame) -> DataFrame:
    """Add the blocks ``placed`` before turn ``first``, as a schedule may have them.

    These are all blocks earned in full and, of those earned in part, the ones due
    first.  No later deadline is missed from there.
    """
    earned = spans.withColumn("clock", F.expr(_CLOCK.format(turn="first")))
    earned = earned.withColumn("earned", F.expr("transform(members, m -> least(m.weight * clock, m.blocks))"))
    earned = earned.withColumn("full", F.expr("transform(earned, e -> floor(e + 1e-9D))"))
    part = "filter(transform(members, (m, i) -> named_struct('due', (full[i] + 1) / m.weight, 'member', i)), x -> earned[x.member] - full[x.member] > 1e-9D)"
    left = "cast(greatest(first - aggregate(full, 0L, (sum, n) -> sum + n), 0) as int)"
    earned = earned.withColumn("soon", F.expr(f"slice(array_sort({part}), 1, {left}).member"))
    return earned.withColumn("placed", F.expr("transform(full, (n, i) -> n + if(array_contains(soon, i), 1L, 0L))"))


def _scheduled(spans: DataFrame, turns: int) -> DataFrame:
    """The turns of each span, from the blocks ``placed`` before it: ``span``, ``begin``, ``end`` and ``turns``."""
    limits = spans.withColumn("first", F.col("span") * turns).withColumn("until", F.expr(f"least(total, first + {turns})"))
    done = limits.withColumn("done", F.expr(_TURNS))
    return done.select("span", F.col("placed").alias("begin"), F.col("done.placed").alias("end"), F.col("done.turns").alias("turns"))


def block_turns(sources: DataFrame, turns: int = SPAN_TURNS, lead: int = LEAD_TURNS) -> DataFrame:
    """The ``turn`` of every ``block`` of every source; ``member`` is the source's place in the order of names."""
    members = F.sort_array(F.collect_list(F.struct("source", "weight", "blocks")))
    every = sources.agg(members.alias("members"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("total"))
    every = staged(every.withColumn("phases", F.expr(_PHASES)), "mixture")
    count = -(-every.first().total // turns)
    spans = sources.sparkSession.range(count).withColumnRenamed("id", "span").join(F.broadcast(every))
    early = spans.withColumn("until", F.col("span") * turns).withColumn("first", F.greatest(F.col("until") - lead, F.lit(0)))
    before = staged_tables()
    done = staged(_scheduled(_suggested(early).withColumn("placed", F.expr(f"{_TURNS}.placed")), turns), "turns")
    while True:
        ends = done.select((F.col("span") + 1).alias("span"), F.col("end").alias("placed"))
        late = staged(done.join(ends, "span").where("begin != placed").select("span", "placed"), "late-spans")
        if late.isEmpty():
            break
        again = _scheduled(late.join(F.broadcast(every)), turns)
        done = staged(done.join(late, "span", "left_anti").unionByName(again), "turns")
        remove_earlier(done, before)
    placed = done.select("span", F.posexplode("turns").alias("at", "next"))
    return placed.select("next.member", "next.block", (F.col("span") * turns + F.col("at")).alias("turn"))


def _block(key: Column, blocks: Column) -> Column:
    return F.pmod(key, blocks)


def mix(documents: DataFrame, key: str, source: str, into: str = "mix", targets: dict[str, float] | None = None, round_blocks: int = ROUND_BLOCKS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All documents with a struct ``into``: their ``block`` in the source and its ``turn`` in the mixture.

    A hash of ``key`` deals the documents of a source to its blocks, so no source
    is ever gathered or ranked.  Turns count from 0 without gaps.  A null source
    is a source of its own.  The number of sources must be small enough for one
    row each in memory.
    """
    sources = staged(source_weights(documents, source, targets, round_blocks, block_rows), "sources")
    turns = staged(block_turns(sources), "turns").select(F.col("member").alias("__member"), F.col("block").alias("__block"), F.col("turn").alias("__turn"))
    members = sources.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("members")).select(F.posexplode("members").alias("__member", "__of"))
    members = members.select("__member", F.col("__of.source").alias("__source"), F.col("__of.blocks").alias("__blocks"))
    dealt = documents.join(F.broadcast(members), documents[f"`{source}`"].cast("string").eqNullSafe(F.col("__source")))
    dealt = dealt.withColumn("__block", _block(F.xxhash64(F.col(f"`{key}`")), F.col("__blocks")))
    placed = dealt.join(sized(turns), ["__member", "__block"])
    mixed = F.struct(F.col("__block").alias("block"), F.col("__turn").alias("turn"))
    return placed.select(*[documents[f"`{name}`"] for name in documents.columns], mixed.alias(into))


def mixed_order(documents: DataFrame, key: str, source: str, into: str) -> DataFrame:
    """The documents in mixture order; inside a block by a hash of their key."""
    mixed = mix(documents, key, source, into)
    return mixed.orderBy(F.col(f"{into}.turn"), F.xxhash64(F.col(f"`{key}`"), F.lit(1)), F.col(f"`{key}`"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture of its sources."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mix(documents, "doc_id", "source").select("doc_id", "source", "mix.block", "mix.turn")


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: all documents, stored in mixture order, with their turn as column ``TURN``."""
    name = free_name(documents, "mix")
    return mixed_order(documents, "doc_id", "source", name).withColumn(TURN, F.col(f"{name}.turn")).drop(name)
