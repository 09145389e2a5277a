"""Corpus jobs over a folder of Parquet tables: documents, labels, benchmark, embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.byte_pairs import decoded_documents, encoded_documents
from geoheat.llm.decontamination import benchmark_matches
from geoheat.llm.embedding_links import embedding_links
from geoheat.llm.lexical_search import ranked_documents
from geoheat.llm.license_scan import scan_licenses
from geoheat.llm.line_templates import without_recurring_lines
from geoheat.llm.mixing import mix
from geoheat.llm.order_minhash import near_duplicate_classes
from geoheat.llm.repeated_passages import without_repeated_passages
from geoheat.llm.token_index import indexed_documents, write_index
from geoheat.llm.toxicity import fit_severity, graded_texts
from geoheat.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file of the corpus, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as searchable token shards and read them back, one row each."""
    documents = _table(spark, tables_dir, "documents")
    return indexed_documents(write_index(documents, scratch_path(spark, "token-index"), word_tokenizer()))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    documents = _table(spark, tables_dir, "documents")
    model = fit_severity(graded_texts(documents, _table(spark, tables_dir, "labels")))
    return model.score(documents.select("doc_id", "text")).drop("text")


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return without_recurring_lines(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    return mix(_table(spark, tables_dir, "documents"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_links(_table(spark, tables_dir, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that passages repeated elsewhere cover, and a digest of the rest."""
    return without_repeated_passages(_table(spark, tables_dir, "documents")).drop("kept")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def lexical_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    return ranked_documents(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decoded_documents(encoded_documents(_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def periodic_run_digests(runs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with digests of all its runs and of the rest.

    Takes the rows of :func:`geoheat.llm.periodic_runs.periodic_runs`.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return runs.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
