"""From raw documents to the tokens of a training mix.

Each stage takes ``(spark, docs, root)`` and returns the documents for the next
one, with the columns it was given; the last returns token ids. ``run`` writes
the result of every stage under the session's checkpoint folder before the next
one starts, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.byte_bpe import encoded_documents
from inkwell.llm.near_duplicates import distinct_documents
from inkwell.llm.quality_rules import good_documents
from inkwell.llm.repeated_passages import deduplicated_texts
from inkwell.llm.rows import read_table
from inkwell.llm.source_mixing import mix_of_documents
from inkwell.plans.workspace import checkpointed


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the quality rules of their language and source."""
    return good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return distinct_documents(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes passages out of the texts that also occur elsewhere."""
    return deduplicated_texts(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draws documents by source; one that is taken several times has as many rows."""
    return mix_of_documents(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return encoded_documents(docs).select(
        "row.doc_id", "row.lang", "row.source", F.size("ids").cast("long").alias("n_tokens"), "ids", (F.col("decoded") == text).alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, root), f"pipeline/{name.replace(' ', '-')}")
    return docs
