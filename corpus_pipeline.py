"""Prepares raw documents for training a language model, from identifying languages to token ids.

``STAGES`` names the steps in order. Each takes the documents that the one before it kept and returns a
DataFrame; all but the last keep the documents' own columns. ``run`` writes what each stage returns to the
shared work folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.decontaminate import clean_documents
from starcube.llm.language_evidence import documents_in_a_language
from starcube.llm.line_dedup import documents_with_new_lines
from starcube.llm.simhash_pivots import one_of_each_group
from starcube.llm.storage import staged, table
from starcube.llm.word_bpe import decode, encode


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes documents whose text is in no language."""
    return documents_in_a_language(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes lines that an earlier document or line has already; every document stays."""
    return documents_with_new_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes documents of which too much comes from the benchmark."""
    return clean_documents(docs, table(spark, source_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's token ids, their number, and a digest of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("text_sha256")
    )


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name)
    return docs
