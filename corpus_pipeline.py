"""Prepares a text corpus: drops toxic, repeated and leaked texts, then tokenizes the rest.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, queries, simhash, toxicity
from tidewater.session import ensure_checkpoint_dir, scratch_path
from tidewater.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the severity from which texts are rejected."""
    severity = toxicity.severity("text", queries.severity_model(spark, docs, sf_dir))
    return docs.where(severity < queries.REJECT_SEVERITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with linked fingerprints (three words, three bits)."""
    return simhash.keep_one_each(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontamination.questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_leaks(docs, items)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    vocabulary = queries.tokenizer_file("word_bpe_49k.json")
    coded = docs.select("doc_id", "lang", "source", bpe.encode("text", vocabulary).alias("ids"))
    return coded.select("*", F.size("ids").cast("long").alias("n_tokens"),
                        bpe.decode("ids", vocabulary).alias("decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored before the next stage reads it."""
    ensure_checkpoint_dir(spark)
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
