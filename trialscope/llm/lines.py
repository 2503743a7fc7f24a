"""Removal of lines that many documents repeat, such as menus and notices.

Lines are compared by a normalised key. A key found in enough documents keeps its
lines in one document only, the one with the largest id; the other lines of every
document stay in order. Only hashes and positions are shuffled to find the
repeated lines; texts move once, to meet the positions they lose.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.sources.tables import load

BLANKS = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. Texts of ASCII alone, the usual case, take the faster ``lower``."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines whose key has ``min_chars`` characters and occurs in ``min_docs`` documents.

    Reads ``doc_id`` and ``text``. A line's key is the line without white space at
    its ends, A to Z in lower case. Returns all rows and columns, with ``text``
    holding the lines that stay (the empty text if none does), and ``n_lines`` and
    ``n_dropped``, which replace columns of that name: lines before dropping and
    lines dropped. A null or empty text is one empty line and comes back empty.
    Rows that repeat a ``doc_id`` count as one document; rows without one stay as
    they are and count for nothing.
    """
    columns = docs.drop("n_lines", "n_dropped").columns
    text = F.coalesce("text", F.lit(""))
    # Each text is cut into lines here, once. Cut where its lines are picked, it would be cut again for every line.
    cut = docs.select(F.col("doc_id").alias("doc"), F.xxhash64(text).alias("row"), F.split(text, "\n", -1).alias("lines"),
                      F.struct(*(f"`{name}`" for name in columns if name != "text")).alias("rest"))
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    lines = (cut.filter(F.col("doc").isNotNull())
             .select("doc", "row", F.posexplode("lines").alias("at", "line"))
             .filter(F.char_length("line") >= min_chars)
             .select("doc", "row", "at", key.alias("key"))
             .filter(F.char_length("key") >= min_chars)
             .select("doc", "row", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    repeated = (lines.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
                .filter(F.col("n") >= min_docs).drop("n"))
    lost = (lines.join(repeated, ["h1", "h2"]).filter(F.col("doc") != F.col("keeper"))
            .groupBy("doc", "row").agg(F.collect_set("at").alias("lost")))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("lost", F.array().cast("array<int>")))
    kept = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(F.transform(places, lambda at: F.get("lines", at)))
    return (cut.join(lost, ["doc", "row"], "left")
            .select(*(F.array_join(kept, "\n").alias("text") if name == "text" else F.col(f"rest.`{name}`") for name in columns),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of the text that stays."""
    cleaned = drop_repeated_lines(load(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
