"""Preparing a document corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept. `run` applies
all stages, writing each result as Parquet under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import line_dedup, near_duplicates, packing, quality
from rentscope.llm.queries import table, tokenizer_file
from rentscope.session import work_root


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.passing_documents(docs, "text", "prose")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across the corpus; those with no word left go."""
    shorter = line_dedup.drop_recurring_lines(docs, "doc_id", "text")
    counted = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return counted.where(F.length(F.translate("text", quality.SPACES, "")) > 0)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word sequences are at least 80 % alike."""
    return near_duplicates.first_of_each_group(docs, "doc_id", "text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_prose),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in `sf_dir`, after all stages."""
    folder, docs = work_root(spark), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
