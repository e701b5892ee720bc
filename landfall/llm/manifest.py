"""A Merkle manifest of a dataset: digests that prove each row belongs to a published root.

Every row is a leaf.  The leaves of a group form a tree of runs of 16 nodes, and the
groups' own digests form one more tree, whose top is the root.  One level is built
by a slot pivot: conditional aggregates spread the nodes of a run over 16 columns,
whose concatenation is hashed.  Leaving out a node's own column gives its siblings,
which is all that a later check of that node needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.staging import sized, staged
from landfall.llm.texts import free_name

FANOUT = 16
SLOTS = [f"slot{slot}" for slot in range(FANOUT)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TAMPERED_FOLD = 5


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of texts, concatenated."""
    return F.sha2(F.concat(*values), 256)


def framed(value: Column) -> Column:
    """A value with its length in front, so that different rows never give the same text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def with_places(frame: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number the rows of every group from 0 in ``order``, as ``place``; the result is a stored table.

    Rows are sorted over range partitions, so a group of any size spreads over many
    tasks.  A place is the row's index in its stored file, shifted by the group's
    rows in earlier files.
    """
    ordered = staged(frame.repartitionByRange(group, *order).sortWithinPartitions(group, *order), "ordered")
    tagged = ordered.withColumns({"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")})
    spans = tagged.groupBy(group, "file").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(group).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")
    # The file is part of the key, so no group is too large for one task of this join.
    shifts = staged(spans.select(F.col(group).alias("of"), F.col("file").alias("in"), shift.alias("shift")), "shifts")
    placed = tagged.join(sized(shifts), F.col(group).eqNullSafe(F.col("of")) & (F.col("file") == F.col("in")))
    return placed.select(*frame.columns, (F.col("row") + F.col("shift")).alias("place"))


def _runs(nodes: DataFrame, value: Column) -> DataFrame:
    """The slot pivot: one row per run of 16 places, with ``value`` of each node in its slot."""
    at = F.col("place") % FANOUT
    slots = [F.max(F.when(at == number, value)).alias(name) for number, name in enumerate(SLOTS)]
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("run")).agg(*slots)


def _around(slot: Column, digests: Column) -> Column:
    """The digests before and after a slot, as two texts."""
    before = F.array_join(F.slice(digests, F.lit(1), slot), "")
    after = F.array_join(F.slice(digests, slot + 2, F.lit(FANOUT)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a tree over the leaves of every ``tree``; leaves have a ``place``, a ``leaf`` digest and other columns.

    Returns the tops (``tree``, ``top``) and the leaves with their ``path``: the
    digests before and after them, and after each of their parents in turn, up to
    the top.  A tree of one leaf has that leaf as its top and an empty path.
    """
    entry = F.struct(*[name for name in leaves.columns if name not in ("tree", "place")])
    digests = [F.coalesce(F.col(f"{name}.leaf"), F.lit("")) for name in SLOTS]
    levels = []
    runs = _runs(leaves, entry)
    while True:
        # Only a tree of a single node has a lone node in its first run.
        alone = (F.col("run") == 0) & F.col(SLOTS[1]).isNull()
        made = runs.withColumns({"alone": alone, "made": F.when(alone, digests[0]).otherwise(digest(*digests))})
        levels.append(staged(made, "runs"))
        if not levels[-1].where("not alone").limit(1).count():
            break
        nodes = levels[-1].where("not alone").select("tree", F.col("run").alias("place"), F.col("made").alias("leaf"))
        runs = _runs(nodes, F.struct("leaf"))
    tops = levels[0].where("alone").select("tree", F.col("made").alias("top"))
    for level in levels[1:]:
        tops = tops.unionByName(level.where("alone").select("tree", F.col("made").alias("top")))

    none = F.array().cast("array<struct<before: string, after: string>>")
    above = levels[-1].withColumn("path", none)
    for level in levels[-2::-1]:
        # Runs meet their parents' runs, which hold the digests that their own nodes share.
        parent = above.select(F.col("tree").alias("of"), F.col("run").alias("parent"), F.col("alone").alias("top"), F.array(*digests).alias("digests"), F.col("path").alias("rest"))
        step = F.when(F.col("top"), none).otherwise(F.array(_around((F.col("run") % FANOUT).cast("int"), F.col("digests"))))
        met = level.join(parent, F.col("tree").eqNullSafe(F.col("of")) & (F.floor(F.col("run") / FANOUT) == F.col("parent")) & ~F.col("alone"), "left")
        above = met.select(*level.columns, F.coalesce(F.concat(step, "rest"), none).alias("path"))
    each = F.explode(F.array(*[F.struct(F.lit(number).alias("slot"), F.col(name).alias("entry")) for number, name in enumerate(SLOTS)]))
    spread = above.select("tree", "alone", "path", F.array(*digests).alias("digests"), each.alias("node")).where("node.entry is not null")
    own = F.array(_around(F.col("node.slot"), F.col("digests")))
    path = F.when(F.col("alone"), F.col("path")).otherwise(F.concat(own, "path"))
    return tops, spread.select("tree", "node.entry.*", path.alias("path"))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, left to right, level by level."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def manifest(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """All columns of ``rows`` and a struct ``proof`` of ``subroot``, ``root`` and ``path``.

    ``leaf`` names the column with each row's digest.  ``subroot`` is the top over
    the leaves of a group in ``order``; ``root`` is the top over the subroots, null
    group first, then in the order of their names' UTF-8 bytes.  Null groups form
    one group.  Rows equal in ``order`` are sorted by their digest, so repeated rows
    give the same root in any file order.  An empty table has no rows and no root.
    If there is a column ``proof`` already, the new one gets an underscore.
    """
    rank = F.struct(*order, F.col(leaf).alias("leaf"))
    packed = rows.select(F.col(group).alias("tree"), rank.alias("rank"), F.struct("*").alias("whole"), F.col(leaf).alias("leaf"))
    placed = with_places(packed, "tree", ["rank"]).drop("rank")
    tops, below = trees(placed)
    tops = with_places(tops.select(F.lit(0).alias("all"), F.col("tree").alias("name"), F.col("top").alias("leaf")), "all", ["name"])
    roots, subroots = trees(tops.select(F.col("all").alias("tree"), "place", "name", "leaf"))
    upper = subroots.crossJoin(F.broadcast(roots.select(F.col("top").alias("root"))))
    upper = staged(upper.select("name", F.col("leaf").alias("subroot"), "root", F.col("path").alias("rest")), "subroots")
    met = below.join(sized(upper), F.col("tree").eqNullSafe(F.col("name")))
    proof = F.struct("subroot", "root", F.concat("path", "rest").alias("path"))
    return met.select("whole.*", proof.alias(free_name(rows, "proof")))


def row_digest(columns: list[str], changed: dict[str, Column] | None = None) -> Column:
    """The digest of a row over ``columns`` in this order, some perhaps with other values."""
    return digest(*[framed((changed or {}).get(name, F.col(name))) for name in columns])


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents, tried out on rows of which every fifth has its text lower-cased."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED_FOLD == 0
    tampered = F.when(fifth, row_digest(columns, {"text": F.translate("text", UPPER, LOWER)}))
    leaves = staged(documents.select("doc_id", "source", row_digest(columns).alias("leaf"), tampered.alias("found")), "leaves")
    path = F.col("proof.path")
    result = manifest(leaves, "source", ["doc_id"], "leaf").select(
        "doc_id", "leaf", "proof.subroot", "proof.root", F.sha2(siblings(path), 256).alias("proof_sha256"),
        folded(F.coalesce("found", "leaf"), path).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
