"""From raw documents to token files: judge, thin out, clean, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm import decontamination, mixing, near_duplicates, quality, token_files
from convoy.llm.tables import documents, saved


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.with_verdict(saved(quality.with_text_counts(docs), "counted"))
    return judged.where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.without_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    marked = decontamination.with_benchmark_hits(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return marked.where("n_hit = 0").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents in mixed order, those of small sources repeated as far as the target mixture asks."""
    return mixing.mix_sources(docs).orderBy("mix_slot", "mix_start").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token files of all documents in the order of their table's files, and what they hold for each."""
    file = F.col("_metadata.file_name")
    # Names are numbered, and longer numbers are later ones.
    placed = docs.select("*", F.length(file).alias("_digits"), file.alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    return token_files.encoded_documents(placed, token_files.word_tokenizer(), order=("_digits", "_file", "_row"))


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to what the last one kept.

    Every stage's rows are written to the shared folder before the next begins.
    """
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
