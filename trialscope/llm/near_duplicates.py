"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles. Sets are ordered by one hash, and runs
of neighbouring retained values are the keys of inverted lists. Documents with
equal sets are one class with one representative, so groups of copies cost a row
each. Every list is first measured against its most central member. That joins
most of a group, and because set distance is a metric, the distances to the centre
rule out most of what is left: only members still apart are compared, on the full
sets, inside the join. Linked documents form components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.words import run_hashes, word_hashes
from trialscope.operators.graph import connected_components
from trialscope.session import materialize
from trialscope.sources.tables import load

SHINGLE_WORDS = 5
PERCENT = 80

RUN = 5          # retained values in one key
RUNS = 64        # keys of a long document
SHORT = 50       # sets up to this size also get exact keys
LONG = 40        # sets from this size on get runs
SKETCH = 96      # retained values by which a pair is estimated
RELATED = 0.35   # share of common retained values from which a pair's distance is worth knowing
NEAR = 0.6       # members further than this from the centre also meet in the single lists


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a text with fewer words is one shingle."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def _keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set: two sets that are similar enough share one."""
    keys = []
    n = len(values)
    if n <= SHORT:
        # Similar sets share at least two of these first values, so some pair of them is common.
        first = values[:n - -(-percent * n // 100) + 2]
        pairs = np.array(list(combinations(first.tolist(), 2)), np.uint64).reshape(-1, 2)
        keys.append(run_hashes(pairs.ravel(), 2)[::2] if len(pairs) else pairs.ravel())
    if n >= LONG:
        keys.append(run_hashes(values[:RUNS + RUN - 1], RUN))
    return np.concatenate(keys)


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, keys = [], [], []
            for text in batch.column(1):
                values = shingle_set(text.as_py(), size)
                counts.append(len(values))
                prints.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
                keys.append(_keys(values, percent).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "print", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, print binary, keys array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shingle_set(text.as_py(), size).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.int64()))], ["doc", "set"])

    return docs.select("doc", "text").mapInArrow(sets, "doc long, set array<long>")


def _estimated(a: str, b: str, share: float) -> Column:
    """Whether two sets have enough retained values in common."""
    one, two = F.slice(a, 1, SKETCH), F.slice(b, 1, SKETCH)
    return F.size(F.array_intersect(one, two)) >= share * F.least(F.size(one), F.size(two))


def _distance(a: str, b: str) -> Column:
    """Jaccard distance of two sets."""
    common = F.size(F.array_intersect(a, b))
    return 1 - common / (F.size(a) + F.size(b) - common)


def _similar(a: str, b: str, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def _measured(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, distance, linked`` for the related ones among the pairs ``a, b``."""
    sketches = sets.select("doc", F.slice("set", 1, SKETCH).alias("sketch"))
    side = lambda table, name: table.select(F.col("doc").alias(name), F.col(table.columns[1]).alias(f"set_{name}"))
    related = (pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b")
               .filter(_estimated("set_a", "set_b", RELATED)).select("a", "b"))
    return (related.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
            .select("a", "b", _distance("set_a", "set_b").alias("distance"), _similar("set_a", "set_b", percent).alias("linked")))


def _components(docs: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(docs.select(F.col("doc").alias("node")), links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return found.withColumnRenamed("node", "doc")


def _left_links(members: DataFrame, measured: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one list that the distances to its centre leave open.

    Two similar documents differ by at most ``limit`` in their distance to any
    third. So each such pair is either near the centre, where all its members meet
    once, or far from it, where they meet in each list they share. A document whose
    distance to the centre was not measured may be either, so it meets both.
    """
    limit = 1 - percent / 100 + 1e-9
    centres = groups.select(F.col("doc").alias("centre"), F.col("component").alias("joined"))
    rows = (members.join(measured.select(F.col("a").alias("centre"), F.col("b").alias("doc"), "distance"), ["centre", "doc"], "left")
            .withColumn("distance", F.when(F.col("doc") == F.col("centre"), 0.0).otherwise(F.col("distance")))
            .join(groups, "doc").join(centres, "centre"))
    near = rows.filter(F.col("distance").isNull() | (F.col("distance") <= NEAR + limit)).select(F.lit(True).alias("near"), F.col("centre").alias("block"), "doc", "distance", "component", "joined")
    far = rows.filter(F.col("distance").isNull() | (F.col("distance") > NEAR)).select(F.lit(False), "key", "doc", "distance", "component", "joined")
    met = near.union(far).distinct()
    open_blocks = (met.groupBy("near", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .filter(F.col("low") != F.col("high")).select("near", "block"))
    met = materialize(met.join(open_blocks, ["near", "block"])).join(sets, "doc")
    a = met.filter(F.col("component") != F.col("joined")).select("near", "block", *(F.col(c).alias(f"{c}_a") for c in ("doc", "distance", "component", "set")))
    b = met.select("near", "block", "joined", *(F.col(c).alias(f"{c}_b") for c in ("doc", "distance", "component", "set")))
    apart = ((F.col("component_a") != F.col("component_b")) & ((F.col("component_b") == F.col("joined")) | (F.col("doc_a") < F.col("doc_b")))
             & (F.coalesce(F.abs(F.col("distance_a") - F.col("distance_b")), F.lit(0.0)) <= limit)
             & (100 * F.least(F.size("set_a"), F.size("set_b")) >= percent * F.greatest(F.size("set_a"), F.size("set_b"))))
    return (a.join(b, (a["near"] == b["near"]) & (a["block"] == b["block"]) & apart & _similar("set_a", "set_b", percent))
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Component of near-duplicates of each document.

    Reads ``doc_id`` (an integer) and ``text``. Documents are linked when their
    shingle sets have at least ``percent`` hundredths in common. Returns ``doc_id,
    n_shingles, component_id, kept`` for each row: the size of its set, the
    smallest ``doc_id`` that links lead to, and whether that is its own. Texts
    without words have an empty set and are linked with nothing. Rows that repeat a
    ``doc_id`` count as linked with each other. Rows without one are left out.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    described = materialize(_described(docs, shingle_words, percent))
    classes = described.filter(F.col("print").isNotNull()).groupBy("print").agg(F.min("doc_id").alias("doc"))
    listed = (described.join(classes, (described["print"] == classes["print"]) & (F.col("doc_id") == F.col("doc")))
              .select("doc", F.explode("keys").alias("key")))
    lists = materialize(listed.join(listed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > 1), "key"))
    # The most central member shares most with the others, so its lists are the longest.
    central = lists.groupBy("doc").agg(F.sum("n").alias("score"))
    centres = lists.join(central, "doc").groupBy("key").agg(F.max_by("doc", F.struct("score", "doc")).alias("centre"))
    members = materialize(lists.drop("n").join(centres, "key"))
    wanted = materialize(lists.select("doc").distinct())
    sets = materialize(_sets(docs.withColumn("doc", F.col("doc_id").cast("long")).join(wanted, "doc", "left_semi"), shingle_words)
                       .dropDuplicates(["doc"]))
    stars = members.filter(F.col("doc") != F.col("centre")).select(F.col("centre").alias("a"), F.col("doc").alias("b")).distinct()
    measured = materialize(_measured(stars, sets, percent))
    links = measured.filter("linked").select("a", "b")
    groups = materialize(_components(wanted, links))
    final = _components(wanted, links.union(_left_links(members, measured, groups, sets, percent)))

    component = F.coalesce("component", "doc", "doc_id")
    return (described.drop("keys").join(classes, "print", "left").join(final, "doc", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents by pairs of neighbouring words."""
    return near_duplicates(load(spark, folder, "documents"), shingle_words=2)
