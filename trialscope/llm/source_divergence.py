"""How the words of each source differ from those of other sources of its language.

The terms kept for a language are sorted and cut into ranges, and each range becomes a minimal
transducer that gives a term its place in the sorted list. Texts are then counted again: every
task adds up the words of its documents and deals them to the ranges, where they stream through
the transducer, which drops all other words. So no machine ever holds a whole vocabulary, and
counts, ties and comparisons work on places instead of text.

Shares are whole numbers of billionths and all arithmetic is exact.
"""

from __future__ import annotations

import functools
import posixpath
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.transducer import Transducer, minimal_transducer
from trialscope.session import materialize
from trialscope.sources.incremental import run_folder
from trialscope.sources.tables import load

# A to Z in lower case, letters and anything outside ASCII as they are, a space for all other bytes.
WORD_BYTES = bytes(byte if chr(byte).islower() or byte > 0x7F else 0x20 for byte in bytes(range(256)).lower())
SCALE = 1_000_000_000
RANGE_TERMS = 20_000       # terms of one transducer
HELD_TERMS = 300_000       # different terms that a task adds up before it passes their counts on
HELD_WORDS = 4_000_000     # words, likewise
BLOCK_BYTES = 4_000_000    # text that is cut into words at once


def _terms(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, block by block: letters and anything outside ASCII, A to Z in lower case."""
    raw = (text or "").encode().translate(WORD_BYTES)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + BLOCK_BYTES)
        end = end if end >= 0 else len(raw)
        yield raw[start:end].split()
        start = end


class _Tally:
    """Counts of terms by source within one language."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.sources: list[str] = []
        self.words: list[np.ndarray] = []
        self.held = 0

    def add(self, source: str, terms: Iterable[bytes], size: int) -> None:
        if self.sources[-1:] != [source]:
            self.sources.append(source)
        numbers = np.fromiter(map(self.numbers.__getitem__, terms), np.int64, size)
        self.words.append(numbers + ((len(self.sources) - 1) << 32))
        self.held += size

    def full(self) -> bool:
        return len(self.numbers) > HELD_TERMS or self.held > HELD_WORDS

    def counts(self) -> tuple[pa.Array, pa.Array, np.ndarray, pa.Array]:
        """Source, term, number of the term and count, for each source and term."""
        both, n = np.unique(np.concatenate([*self.words, np.zeros(0, np.int64)]), return_counts=True)
        numbers = both & 0xFFFFFFFF
        return (pa.array(self.sources, pa.string()).take(pa.array(both >> 32)), pa.array(list(self.numbers), pa.binary()).take(pa.array(numbers)),
                numbers, pa.array(n, pa.int64()))


def _rows_held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows hold each term, added up by task; ``lang, text`` come sorted by language."""
    tally, lang = _Tally(), None

    def passed_on() -> pa.RecordBatch:
        _, terms, _, n = tally.counts()
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), terms, n], ["lang", "term", "n"])

    for batch in batches:
        for row_lang, text in zip(*batch.columns, strict=True):
            if tally.full() or row_lang != lang:
                if lang is not None:
                    yield passed_on()
                tally, lang = _Tally(), row_lang
            different = set().union(*_terms(text.as_py()))
            tally.add("", different, len(different))
    if lang is not None:
        yield passed_on()


def _dealt(firsts: dict[str, list[bytes]], numbers: dict[str, int]):
    """A function for ``mapInArrow``: how often each source uses each term, with the range that the term falls into.

    ``lang, source, text`` come sorted by language and source. Terms before all ranges of their language go.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, lang = _Tally(), None

        def passed_on() -> pa.RecordBatch:
            sources, terms, term_numbers, n = tally.counts()
            at = np.array([bisect_right(firsts[lang], term) for term in tally.numbers], np.int64)[term_numbers]
            dealt = pa.RecordBatch.from_arrays([pa.array(at + (numbers[lang] - 1), pa.int32()), sources, terms, n], ["range", "source", "term", "n"])
            return dealt.filter(pa.array(at > 0))

        for batch in batches:
            for row_lang, source, text in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2), strict=True):
                if row_lang not in firsts:
                    continue
                if tally.full() or row_lang != lang:
                    if lang is not None:
                        yield passed_on()
                    tally, lang = _Tally(), row_lang
                for block in _terms(text.as_py()):
                    tally.add(source, block, len(block))
        if lang is not None:
            yield passed_on()

    return deal


def _ranges(kept: DataFrame) -> DataFrame:
    """``lang, first, terms`` and a transducer, for each range of a language's sorted terms."""
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        lang = None
        for batch in batches:
            for row_lang, term in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and (row_lang != lang or len(held) == RANGE_TERMS):
                    yield range_of(lang, held)
                    held = []
                lang = row_lang
                held.append(term)
        if held:
            yield range_of(lang, held)

    def range_of(lang: str, terms: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"lang": lang, "first": terms[0], "terms": terms}
                                           | {name: part.tobytes() for name, part in minimal_transducer(terms)._asdict().items()}])

    return (kept.select("lang", "term").repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(build, "lang string, first binary, terms array<binary>, arcs binary, target binary, before binary"))


@functools.lru_cache(maxsize=2)
def _transducer(folder: str, number: int) -> Transducer:
    files, root = fs.FileSystem.from_uri(folder)
    row, = dataset.dataset(posixpath.join(root, f"range={number}"), filesystem=files, format="parquet").to_table(columns=list(Transducer._fields)).to_pylist()
    return Transducer(*(np.frombuffer(part, np.int64) for part in row.values()))


def _placed(folder: str):
    """A function for ``mapInArrow`` that puts a term's place in its range for the term and drops terms that are not kept."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("range").to_numpy()
            for number in np.unique(ranges).tolist():
                part = batch.filter(pa.array(ranges == number))
                terms = part.column("term")
                ends = np.frombuffer(terms.buffers()[1], np.int32)[terms.offset:terms.offset + len(terms) + 1]
                places = _transducer(folder, number).places(np.frombuffer(terms.buffers()[2], np.uint8), ends[:-1], ends[1:])
                found = pa.RecordBatch.from_arrays([part.column("range"), pa.array(places, pa.int32()), part.column("source"), part.column("n")],
                                                   ["range", "place", "source", "n"])
                yield found.filter(pa.array(places >= 0))

    return place


def kept_term_counts(docs: DataFrame, min_docs: int = 3) -> tuple[DataFrame, DataFrame]:
    """How often each source uses each kept term, and the kept terms.

    Reads ``lang``, ``source`` and ``text``, nulls as empty. A language keeps the terms
    that at least ``min_docs`` of its rows hold. Returns ``lang, range, place, source, n``
    for counts over 0, and ``lang, range, place, term``. Terms of a language sort by
    range and place.
    """
    spark = docs.sparkSession
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")), "text")
    # Sorted where they are, without a shuffle, so that a task adds up one source after the other.
    held = texts.select("lang", "text").sortWithinPartitions("lang").mapInArrow(_rows_held, "lang string, term binary, n long")
    ranges = materialize(_ranges(materialize(held.groupBy("lang", "term").agg(F.sum("n").alias("docs")).filter(F.col("docs") >= min_docs))))
    firsts: dict[str, list[bytes]] = {}
    numbers: dict[str, int] = {}
    numbered: list[tuple] = []
    # One short row for each RANGE_TERMS kept terms.
    for number, row in enumerate(ranges.select("lang", "first").orderBy("lang", "first").toLocalIterator()):
        numbers.setdefault(row.lang, number)
        firsts.setdefault(row.lang, []).append(bytes(row.first))
        numbered.append((row.lang, bytes(row.first), number))
    order = F.broadcast(spark.createDataFrame(numbered, "lang string, first binary, range int"))
    folder = run_folder(spark, "vocabulary")
    written = ranges.join(order, ["lang", "first"]).drop("first")
    written.write.partitionBy("range").parquet(folder)
    vocabulary = spark.read.schema(written.schema).parquet(folder).select("lang", "range", F.posexplode("terms").alias("place", "term"))
    counts = (texts.sortWithinPartitions("lang", "source").mapInArrow(_dealt(firsts, numbers), "range int, source string, term binary, n long")
              .repartitionById(max(1, len(numbered)), "range").mapInArrow(_placed(folder), "range int, place int, source string, n long")
              .groupBy("range", "place", "source").agg(F.sum("n").alias("n")).join(order.drop("first"), "range"))
    return counts, vocabulary


def _whole(number: Column, by: Column) -> Column:
    return F.call_function("div", number, by)


def _share(n: Column, total: Column, kept: Column) -> Column:
    """Billionths, with one added to each count so that none is 0."""
    return 1 + _whole(F.lit(SCALE).cast("decimal(10,0)") * (n + 1), F.greatest(total + kept, F.lit(1)).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return _whole((p - q) * (p - q), q)


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """What sets each source apart from its language, and how far it is from each other source.

    Reads ``lang``, ``source`` and ``text``, nulls as empty; every language and source that
    occurs is a group. A group's share ``p`` of a kept term is compared with another share
    ``q`` by ``(p - q)^2 / q``, rounded down. Returns ``lang, source, part, item, value,
    rank``. Part ``pair`` has a row for each other source of the language, with the sum
    over all kept terms. Part ``term`` has the ``top`` terms that the group uses more than
    its language does. Ranks go by value from 1, ties by the item's code points.
    """
    counts, vocabulary = kept_term_counts(docs, min_docs)
    counts = materialize(counts)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    sizes = totals.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(vocabulary.groupBy("lang").agg(F.count("*").alias("kept")), "lang")
    groups = materialize(
        docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
        .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "used", "lang_total", "kept"])
        .withColumn("p0", _share(F.lit(0), F.col("total"), F.col("kept"))))
    in_lang = F.sum("n").over(Window.partitionBy("range", "place"))
    shares = materialize(counts.withColumn("in_lang", in_lang).join(groups, ["lang", "source"])
                         .select("lang", "source", "range", "place", "p0", _share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
                                 _share(F.col("in_lang"), F.col("lang_total"), F.col("kept")).alias("q")))
    return _terms_apart(shares, vocabulary, top).unionByName(_pairs(shares.drop("q"), groups.drop("total", "lang_total")))


def _terms_apart(shares: DataFrame, vocabulary: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "range", "place")
    return (shares.filter(F.col("p") > F.col("q")).select("lang", "source", "range", "place", _difference(F.col("p"), F.col("q")).alias("value"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(vocabulary.drop("lang"), ["range", "place"])
            .select("lang", "source", F.lit("term").alias("part"), F.decode("term", "utf-8").alias("item"), "value", "rank"))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Each source against each other one of its language.

    Most terms are used by one of two sources at most. Their part of the sum needs only the
    number of terms with each share; terms that both use then correct it.
    """
    side = lambda table, name: table.select("lang", *(F.col(c).alias(f"{c}_{name}") for c in table.columns if c != "lang"))
    a, b = side(groups, "a"), side(groups, "b")
    pairs = a.join(b, "lang").filter(F.col("source_a") != F.col("source_b"))
    unused = pairs.select("lang", "source_a", "source_b", ((F.col("kept_a") - F.col("used_a") - F.col("used_b"))
                                                           * _difference(F.col("p0_a"), F.col("p0_b"))).alias("value"))
    alike = shares.groupBy("lang", "source", "p0", "p").agg(F.count("*").alias("terms"))
    alone = []
    for name, other, value in (("a", b, _difference(F.col("p_a"), F.col("p0_b"))), ("b", a, _difference(F.col("p0_a"), F.col("p_b")))):
        alone.append(side(alike, name).join(other, "lang").filter(F.col("source_a") != F.col("source_b"))
                     .select("lang", "source_a", "source_b", (F.col(f"terms_{name}") * value).alias("value")))
    corrected = lambda p, p0, q, q0: F.sum(_difference(F.col(p), F.col(q)) - _difference(F.col(p), F.col(q0))
                                           - _difference(F.col(p0), F.col(q)) + _difference(F.col(p0), F.col(q0)))
    ways = F.array(*(F.struct(F.col(one).alias("source_a"), F.col(other).alias("source_b"), F.col(value).alias("value"))
                     for one, other, value in (("source_a", "source_b", "there"), ("source_b", "source_a", "back"))))
    same = (F.col("range_a") == F.col("range_b")) & (F.col("place_a") == F.col("place_b"))
    both = (side(shares, "a").join(side(shares, "b").withColumnRenamed("lang", "lang_b"), same)
            .filter(F.col("source_a") < F.col("source_b")).groupBy("lang", "source_a", "source_b")
            .agg(corrected("p_a", "p0_a", "p_b", "p0_b").alias("there"), corrected("p_b", "p0_b", "p_a", "p0_a").alias("back"))
            .select("lang", F.inline(ways)))
    order = Window.partitionBy("lang", "source_a").orderBy(F.desc("value"), "source_b")
    return (unused.union(alone[0]).union(alone[1]).union(both).groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))
            .select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), "value",
                    F.row_number().over(order).alias("rank")))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every source of all documents against its language and the language's other sources."""
    return source_divergence(load(spark, folder, "documents"))
