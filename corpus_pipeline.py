"""Prepares a corpus for training: good documents, one of each group of copies, no test items, packed.

Every stage takes the session, the documents that the stage before kept and the folder of
tables, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm import contamination, packing, quality, similarity
from geoledger.llm.queries import table, tokenizer_file
from geoledger.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_score("text", model) >= 0.3)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose word shingles overlap by 80 percent."""
    return similarity.one_of_each(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_leaks(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in training sequences of 1,024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("benchmark_leaks", keep_unleaked),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs, work = table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
