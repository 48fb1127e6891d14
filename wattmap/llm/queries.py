"""Corpus jobs over a folder of Parquet tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmap.llm import (
    chats, collocations, credentials, embeddings, interactions, language, lines, lm, mixing, packing, simhash, toxicity, urls,
)
from wattmap.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(of: str, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col(of).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold("doc_id", 3) == 1).alias("held_out"))
    profiles = language.prototypes(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language.classify(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.98)


#: Lists for the pages' invented sites: English, Spanish and French sections of some domains.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every whole text and the verdict of line-first cleaning."""
    return lines.clean(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "clean_text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known formats, and all spans."""
    found = _table(spark, data_dir, "documents").select(
        "doc_id", credentials.findings(F.col("text")).alias("spans")
    ).checkpoint()
    limit = credentials.rejection_limit(found)
    base = F.filter("spans", lambda s: s["surprise"].isNull())
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind, _ in credentials.FORMATS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(credentials.written(base), 256).alias("base_sha256"),
        credentials.written(credentials.accepted(F.col("spans"), limit)).alias("spans"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that large and small sources are closer in weight, in random order."""
    return mixing.mix(_table(spark, data_dir, "documents"), temperature=0.5, copy_column="copy")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], length=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under word counts and a language model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_fold("doc_id", 10) == 0).alias("held_out"))
    return lm.score(docs, docs.where("not held_out"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of low quality and, knowing that, toxic; ``toxic`` flags the likely ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = toxicity.train(docs, labels, ["poor", "toxic"])
    return docs.select("doc_id", toxicity.probabilities(F.col("text"), chain).alias("p")).select(
        "doc_id", (F.col("p.toxic") >= 0.5).alias("toxic"), F.col("p.toxic").alias("toxic_score"),
        F.col("p.poor").alias("poor_score"),
    )


#: Text filters whose interaction is audited, in the order of their letters.
FILTERS = "ABCDE"


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per source, in every order in which they could run.

    A: fewer than 50 words. B: under 65 percent of the words are distinct. C: over
    5 percent of the characters are capitals (A-Z). D: a character of ``#$%&*|``.
    E: a document with a smaller id has the same text. ``labels`` tells which
    removed documents are good or toxic; a document labelled twice counts if one
    label says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", F.col("source").alias("part"), F.sha2(text, 256).alias("same_text"), F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_distinct"), F.length(text).alias("n_chars"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("n_capitals"), F.rlike(text, F.lit("[#$%&*|]")).alias("D"),
    )
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    checked = counted.join(labels, "doc_id", "left").select(
        "doc_id", "part", "same_text", "D", "good", "toxic", (F.col("n_words") < 50).alias("A"),
        (100 * F.col("n_distinct") < 65 * F.col("n_words")).alias("B"),
        (100 * F.col("n_capitals").cast("long") > 5 * F.col("n_chars").cast("long")).alias("C"),
    ).checkpoint()
    return interactions.audit(interactions.mark_repeats(checked, "same_text", "doc_id", "E"), FILTERS, ["good", "toxic"])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language that occur at least 100 times."""
    return collocations.collocations(_table(spark, data_dir, "documents"), least=100, longest=5, top=2000)


def chat_digests(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Formats chat records and reads them back: digests of all turns and of what is to be learned.

    One row per record; everything but the id is null where the layout is unknown.
    """
    read = chats.format_records(records).select(
        id_column, "layout", "formatted", chats.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chats.read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        id_column, F.when(F.col("turns").isNotNull(), F.size("turns")).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "layout",
    )
