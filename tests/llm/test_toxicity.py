"""Toxicity chain: accuracy on documents left out of training, and odd rows."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.conftest import PROSE
from wattmap.llm import toxicity


def test_held_out_accuracy(spark):
    sf = data_dir("sf0.1")
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = toxicity.train(docs, labels.where("doc_id % 3 <> 0"), ["poor", "toxic"])
    found = docs.join(labels.where("doc_id % 3 = 0").dropna(), "doc_id").select(
        "toxic", (toxicity.probabilities(F.col("text"), chain)["toxic"] >= 0.5).alias("flag")
    ).groupBy("toxic").agg(F.avg(F.col("flag").cast("int")).alias("flagged"), F.count("*").alias("n")).collect()
    flagged = {r["toxic"]: r["flagged"] for r in found}
    assert flagged[1] > 0.85 and flagged[0] < 0.01


def test_later_categories_use_earlier_ones(documents, spark):
    texts = [f"{PROSE} {'awful' if i % 2 else 'fine'}" for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)], "doc_id long, a int, b int")
    chain = toxicity.train(documents(texts), labels, ["a", "b"])
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1 and chain.weights[1][-2] > 0


def test_odd_rows_and_no_labels(odd_documents, spark):
    labels = spark.createDataFrame([(5, 1, 0), (5, 1, 0), (6, None, 1), (None, 1, 1), (3, 0, 1)], "doc_id long, a int, b int")
    for given in (labels, labels.limit(0)):
        chain = toxicity.train(odd_documents, given, ["a", "b"])
        found = odd_documents.select(toxicity.probabilities(F.col("text"), chain).alias("p")).select("p.*").collect()
        assert len(found) == odd_documents.count() and all(0 <= x <= 1 for r in found for x in r)
