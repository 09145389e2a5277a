"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and index it.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with
their columns; the last returns the index of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.decontamination import without_benchmark_items
from geoheat.llm.jobs import word_tokenizer
from geoheat.llm.mixing import mixed_documents
from geoheat.llm.order_minhash import without_near_duplicates
from geoheat.llm.token_index import indexed_documents, write_index
from geoheat.llm.toxicity import fit_severity, graded_texts
from geoheat.session import checkpointed, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a severity model of the labelled ones doesn't reject."""
    model = fit_severity(graded_texts(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    # The documents' own columns stay apart from the scores, which may share a name.
    scored = model.score(docs.select(F.struct("*").alias("document"), "text"))
    return scored.where("not toxic").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed_documents(docs)


def index_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token shards; where each one is and its checksum."""
    return indexed_documents(write_index(docs, scratch_path(spark, "token-index"), word_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_items),
    ("source_mix", mix_sources),
    ("token_index", index_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, each written before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir), name)
    return docs
