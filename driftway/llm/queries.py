"""Each operator applied to a folder's whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from driftway.llm.decontamination import leaked_items
from driftway.llm.exact_copies import copy_groups
from driftway.llm.language_id import document_languages, fit_languages
from driftway.llm.lexical_search import search_texts
from driftway.llm.license_scan import scan_licenses
from driftway.llm.mixing import mix_sources
from driftway.llm.near_copies import near_copy_groups
from driftway.llm.quality import resample
from driftway.llm.repeated_passages import cut_repeats
from driftway.llm.token_alignment import aligned_tokens
from driftway.llm.token_counts import token_counts
from driftway.llm.toxicity import fit_toxicity, toxicity_scores
from driftway.llm.url_filter import judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return judge_urls(_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document."""
    return scan_licenses(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document: sources weigh 5, 2, 1 in turn and share 150 % of all words."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts of the documents; the largest identifier of each group stays."""
    return copy_groups(_table(spark, folder, "documents"), keep="largest").drop("print")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels."""
    docs = _table(spark, folder, "documents")
    return toxicity_scores(docs, fit_toxicity(docs, _table(spark, folder, "labels")))


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents that favours texts like those labelled good."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document, learnt from the documents' own languages."""
    docs = _table(spark, folder, "documents")
    return document_languages(docs, fit_languages(docs))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 % or more."""
    return near_copy_groups(_table(spark, folder, "documents"), n=3, percent=90).drop("print")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 50-word passages that an earlier one has."""
    return cut_repeats(_table(spark, folder, "documents"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens aligned between a byte-level vocabulary and a SentencePiece model."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return aligned_tokens(_table(spark, folder, "documents"), *files)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a budget of 4,096."""
    return token_counts(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), limit=4096)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_texts(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)
