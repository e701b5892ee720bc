"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes the documents that the stage before kept.  Results are stored
between stages, so a lost executor never sends the work back to the start, and
removed once the next stage is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.language import known_language
from landfall.llm.mixing import mixed_sources
from landfall.llm.neardups import one_of_each
from landfall.llm.packing import packed
from landfall.llm.staging import remove_earlier, staged, staged_tables
from landfall.llm.toxicity import without_toxic

STAGES = [
    ("language", known_language),
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each),
    ("mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the last result is returned unstored."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = staged_tables()
    for name, stage in STAGES[:-1]:
        documents = staged(stage(spark, documents, sf_dir), name.replace(" ", "-"))
        remove_earlier(documents, before)
    return STAGES[-1][1](spark, documents, sf_dir)
