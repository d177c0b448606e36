"""Prepare a training corpus: drop toxic texts, copies, near copies and leaked test items, then mix the sources.

Each stage reads all documents that the stage before it kept, and returns them with their columns unchanged. The last
one adds ``copies``: how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftway.llm.decontamination import drop_leaks
from driftway.llm.exact_copies import drop_copies
from driftway.llm.mixing import mixed_documents
from driftway.llm.near_copies import drop_near_copies
from driftway.llm.toxicity import drop_toxic, fit_toxicity
from driftway.session import materialize


def without_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the labels, doesn't call toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by sets of five-word shingles that overlap by 80 % or more."""
    return drop_near_copies(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix, with the number of copies to take."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_leaks),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is written once and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
