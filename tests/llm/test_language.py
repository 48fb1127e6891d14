"""Language identification: held-out accuracy, and defined results for odd texts."""

import numpy as np
import random
import string

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattmap.llm import language, queries


def test_held_out_accuracy(spark):
    sf = data_dir("sf0.01")
    found = queries.document_languages(spark, sf).where("held_out and lang_pred <> 'und'")
    lang = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang").dropna()
    right = found.join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_texts(odd_documents):
    profiles = language.prototypes(odd_documents)
    assert list(profiles) == ["en"]
    found = odd_documents.select("text", language.classify(F.col("text"), profiles).alias("f")).select("text", "f.*").collect()
    assert len(found) == odd_documents.count()
    for row in found:
        letters = any(c.isalpha() for c in row["text"] or "")
        assert row["lang_pred"] == ("en" if letters else "und")
        assert 0 <= row["score"] <= 1


def test_nothing_learned(documents):
    profiles = language.prototypes(documents([]))
    found = documents(["some text"]).select(language.classify(F.col("text"), profiles).alias("f")).first()["f"]
    assert (found["lang_pred"], found["score"]) == ("und", 0.0)


def test_bundle_is_the_sum_of_its_texts():
    texts = ["one text", "and another, longer text"]
    assert (language.bundle(texts).sum(axis=0) == language.bundle(texts, owners=np.zeros(2, int), size=1)[0]).all()


def test_random_letters_are_rejected_and_short_texts_stay(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text").where("text rlike '[a-zA-Z]'")
    profiles = language.prototypes(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet"))
    draw = random.Random(3)
    # Made-up words of random letters.
    words = lambda n: " ".join("".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9))) for _ in range(n))
    noise = spark.createDataFrame([(-i, words(n)) for i, n in enumerate([20, 100, 300, 2000] * 10, 1)], "doc_id long, text string")
    found = docs.unionByName(noise).withColumn("found", language.classify(F.col("text"), profiles))
    gone = found.where(language.rejected(F.col("found"), F.col("text"), language.chance_scores(profiles))).select("doc_id").collect()
    assert all(r["doc_id"] < 0 for r in gone) and len(gone) >= 36
