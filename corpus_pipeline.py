"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns the documents it keeps, with the columns they came with; the last one
returns where each piece of a document lies among the training sequences.
Between steps the documents are written and read again, so a lost executor
repeats the work of one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.llm import decontamination, jaccard_join, language_id, line_dedup, packing
from tasklens.llm.expressions import spaced
from tasklens.sources.tables import read_table, write_version


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the corpus's languages."""
    return language_id.known_language(docs, language_id.train(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; documents that were nothing else go."""
    found = line_dedup.dedup_lines(docs)
    changed, words = F.col("n_removed") > 0, F.replace(spaced(F.col("text")), F.lit(" "), F.lit(""))
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return found.filter(~changed | (words != "")).withColumn("n_chars", length.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return jaccard_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, data_dir), spark, f"pipeline_{name}")
    return docs
