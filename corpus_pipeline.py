"""From raw documents to packed training sequences.

The stages keep documents written in a language, keep one of each group of
near-duplicates, mix the sources to their target sizes and pack the result.
Each stage's table is written to the shared folder and read back, so a lost
executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, mixing, packing, simhash
from tessera.llm.encoding import default_tokenizer
from tessera.llm.shards import new_folder
from tessera.session import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without letters."""
    return language.in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by SimHash."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of its source asks; a repeated document is a repeated row."""
    mixed = mixing.mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"))
    copies = mixed.filter("mix_copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
    return copies.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; one row per piece."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
