"""From raw documents to packed training sequences, in stages that each read what the one before wrote.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmap.llm import credentials, language, mixing, packing, simhash
from wattmap.session import materialize, run_dir, scratch_dir
from wattmap.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or no nearer to a language than random ones; ``lang`` becomes the language found."""
    profiles = language.prototypes(docs)
    found = docs.withColumn("lang", language.classify(F.col("text"), profiles))
    kept = found.where(~language.rejected(F.col("lang"), F.col("text"), language.chance_scores(profiles)))
    return kept.withColumn("lang", F.col("lang.lang_pred"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return credentials.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def balanced_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources approach their target weights, in random order."""
    return mixing.mix(docs, temperature=0.5)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], length=2048)


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixing", balanced_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the folder's ``documents``; what lies between them goes to the shared folder and is removed."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    *earlier, (_, last) = STAGES
    with scratch_dir(spark, "corpus") as between:
        for number, (name, stage) in enumerate(earlier):
            docs = materialize(stage(spark, docs, data_dir), f"{between}/{number}-{name}")
        return materialize(last(spark, docs, data_dir), run_dir(spark, "corpus"))
