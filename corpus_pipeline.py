"""The corpus pipeline: raw documents to a training mix, stage by stage.

Each stage works on all that the one before kept, and its result is a stored
table, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.llm.decontamination import drop_contaminated
from storeledger.llm.lines import drop_repeated_lines
from storeledger.llm.mixing import mixed_documents
from storeledger.llm.simhash import drop_similar
from storeledger.llm.tables import read, stored
from storeledger.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_similar(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words taken, in the mix's order."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("repeated lines", without_repeated_lines),
    ("similar documents", without_similar),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
