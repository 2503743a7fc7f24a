"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept. ``run`` writes every stage's
documents as Parquet in the shared checkpoint folder and reads them back for the
next, so that a lost machine costs part of one stage and each stage can be looked
at afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.lines import drop_repeated_lines
from trialscope.llm.near_duplicates import near_duplicates
from trialscope.llm.packing import packed_sequences
from trialscope.llm.personal_data import mask_personal_data
from trialscope.llm.text_quality import classify_quality, trusted_documents
from trialscope.sources.incremental import run_folder
from trialscope.sources.tables import load


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that read unlike those labelled good in ``labels``."""
    judged = classify_quality(docs, trusted_documents(load(spark, folder, "labels")))
    return docs.join(judged.filter(~F.col("keep")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without lines that three or more documents share; the last document keeps them."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    copies = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With a mark in place of each piece of personal data."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of token ids, each with the places of the documents in it."""
    return packed_sequences(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("lines", keep_new_lines),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; returns the packed sequences."""
    shared = run_folder(spark, "corpus")
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{shared}/{name}")
        docs = spark.read.parquet(f"{shared}/{name}")
    return docs
