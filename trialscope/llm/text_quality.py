"""Text quality as perplexity under a character model of trusted text.

An interpolated modified Kneser-Ney model of runs of four characters is counted
over the trusted documents. It holds every run that they contain, so it grows with
them and stays a distributed table. Documents are dealt into shards; the distinct
runs of a shard are joined to the model, and each shard scores its texts with the
counts that came back. A document is kept while its perplexity stays under a high
quantile of its language's trusted texts that the model has not learned from.

A run is one 64-bit number with ``BITS`` bits for each character, the last one
lowest. Shorter runs have zeros in front, so runs of all lengths share one key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import materialize
from trialscope.sources.tables import load

ORDER = 4
BITS = 12
CODES = 1 << BITS   # characters from CODES - 2 on share codes
TRUSTED_QUANTILE = 0.995
HELD_OUT = 4        # every so many trusted documents set the thresholds instead of teaching the model
PRIOR_CHARS = 100.0
SLACK = 1.1
SHARD_BYTES = 16_000_000

_START = 1


def character_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``ORDER`` characters, sorted, with their counts; start marks stand before the text.

    All digits count as one character, so that numbers do not make a text unlikely.
    """
    points = np.frombuffer((text or "").encode("utf-32-le"), "<u4").astype(np.int64)
    points[(points >= ord("0")) & (points <= ord("9"))] = ord("0")
    codes = np.concatenate((np.full(ORDER - 1, _START), points % (CODES - 2) + 2))
    runs = np.zeros(len(points), np.int64)
    for place in range(ORDER):
        runs = (runs << BITS) + codes[place:place + len(points)]
    return np.unique(runs, return_counts=True)


def _ending(runs: np.ndarray, length: int) -> np.ndarray:
    return runs & ((1 << BITS * length) - 1)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(0):
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in character_runs(text.as_py())], ["run", "n"])


def character_model(texts: DataFrame) -> DataFrame:
    """The model of the column ``text``, as ``run, share, rest``.

    ``share`` is the discounted share of a run among those that differ in the last
    character only; ``rest`` is what a run, as the context of the next character,
    leaves to shorter contexts.
    """
    level = materialize(texts.select("text").mapInArrow(_count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")))
    levels = level.withColumn("length", F.lit(ORDER))
    for length in range(ORDER - 1, 0, -1):  # a shorter run counts once for each character seen before it
        level = level.groupBy(F.col("run").bitwiseAND(F.lit((1 << BITS * length) - 1)).alias("run")).agg(F.count("*").alias("n"))
        levels = levels.union(level.withColumn("length", F.lit(length)))
    levels = materialize(levels)

    seen = [F.count_if(F.col("n") == k) for k in range(1, 5)]
    share = F.coalesce(F.try_divide(seen[0], seen[0] + 2 * seen[1]), F.lit(0.5))
    off = [F.coalesce(k - (k + 1) * share * F.try_divide(seen[k], seen[k - 1]), F.lit(k / 2)) for k in (1, 2, 3)]
    off = [F.greatest(F.lit(0.1), F.least(F.lit(0.9 * k), value)).alias(f"off{k}") for k, value in enumerate(off, 1)]
    levels = (levels.join(F.broadcast(levels.groupBy("length").agg(*off)), "length")  # one row for each length
              .select("run", F.shiftright("run", BITS).alias("context"), "n",
                      F.when(F.col("n") == 1, F.col("off1")).when(F.col("n") == 2, F.col("off2")).otherwise(F.col("off3")).alias("off")))
    contexts = levels.groupBy("context").agg(F.sum("n").alias("total"), F.sum("off").alias("all_off"))
    shares = levels.join(contexts, "context").select("run", ((F.col("n") - F.col("off")) / F.col("total")).alias("share"), F.lit(None).cast("double").alias("rest"))
    rests = contexts.select("context", F.lit(None).cast("double"), F.col("all_off") / F.col("total"))
    return shares.union(rests).groupBy("run").agg(F.max("share").alias("share"), F.max("rest").alias("rest"))


def _wanted(texts: pa.Table) -> pa.Table:
    """All runs and contexts that one shard needs from the model."""
    runs = np.unique(np.concatenate([character_runs(text.as_py())[0] for text in texts.column("text")]))
    needed = [part for length in range(1, ORDER + 1) for part in (_ending(runs, length), _ending(runs, length) >> BITS)]
    needed = np.unique(np.concatenate(needed))
    return pa.table({"shard": pa.array(np.full(len(needed), texts.column("shard")[0].as_py(), np.int64)), "run": needed})


def _score(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Negative log probability of each text of one shard."""
    known = known.sort_by("run")
    keys = known.column("run").to_numpy()
    share, rest = (known.column(name).fill_null(default).to_numpy() for name, default in (("share", 0.0), ("rest", 1.0)))
    runs = keys[keys >> BITS * (ORDER - 1) > 0]
    chance = np.full(len(runs), 1 / CODES)
    for length in range(1, ORDER + 1):
        ending = _ending(runs, length)
        chance = share[np.searchsorted(keys, ending)] + rest[np.searchsorted(keys, ending >> BITS)] * chance
    cost = -np.log(chance)
    costs, sizes = [], []
    for text in texts.column("text"):
        own, counts = character_runs(text.as_py())
        costs.append(float(cost[np.searchsorted(runs, own)] @ counts))
        sizes.append(int(counts.sum()))
    return pa.table({"doc_id": texts.column("doc_id"), "lang": texts.column("lang"), "cost": pa.array(costs, pa.float64()), "n_chars": pa.array(sizes, pa.int64())})


def text_costs(docs: DataFrame, model: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, lang, cost, n_chars`` of each row of ``doc_id, lang, text``: its negative log probability and length."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(total / shard_bytes) or 1)).alias("shard")
    dealt = docs.select(shard, "doc_id", F.col("lang").cast("string").alias("lang"), "text")
    known = dealt.groupBy("shard").applyInArrow(_wanted, "shard long, run long").join(model, "run", "left")
    kind = dict(docs.dtypes)["doc_id"]
    return (dealt.groupBy("shard").cogroup(known.groupBy("shard"))
            .applyInArrow(_score, f"doc_id {kind}, lang string, cost double, n_chars long"))


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = TRUSTED_QUANTILE,
                     prior_chars: float = PRIOR_CHARS, slack: float = SLACK) -> DataFrame:
    """Perplexity of each document and whether it reads like the trusted ones.

    ``docs`` has ``doc_id, text, lang``; ``trusted`` has the ``doc_id`` of trusted
    documents. Returns ``doc_id, lang, n_chars, perplexity, threshold, keep``, one
    row for each ``doc_id``: the perplexity per character; the language's
    ``quantile`` of the perplexities of trusted texts held out from the model (of
    all languages where it has none) times ``slack``; and whether the document
    stays under it. So that a few odd characters do not condemn a short text,
    ``prior_chars`` characters of average trusted text are mixed into every
    document. Empty and null texts have the average perplexity and are kept. With
    no held-out text everything is kept. Rows without ``doc_id`` are left out.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "lang", "text")
    held_out = (F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0).alias("held_out")
    chosen = docs.select("doc_id").join(trusted.select("doc_id"), "doc_id", "left_semi").distinct().select("doc_id", held_out)
    model = materialize(character_model(docs.join(chosen.filter(~F.col("held_out")), "doc_id", "left_semi")))
    scored = materialize(text_costs(docs, model).groupBy("doc_id")
                         .agg(F.min("lang").alias("lang"), F.sum("cost").alias("cost"), F.sum("n_chars").alias("n_chars"))
                         .join(chosen, "doc_id", "left"))
    total = scored.filter("held_out").agg(F.sum("cost"), F.sum("n_chars")).first()
    usual = total[0] / total[1] if total[1] else 0.0
    level = (F.col("cost") + usual * prior_chars) / (F.col("n_chars") + prior_chars)
    scored = scored.withColumn("perplexity", F.exp(level))
    edge = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    of_all = scored.filter("held_out").agg(edge).first()[0]
    edges = scored.filter("held_out").groupBy(F.col("lang").alias("of")).agg(edge.alias("edge"))
    threshold = F.coalesce("edge", F.lit(of_all), F.lit(float("inf"))) * slack
    return (scored.join(edges, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "lang", "n_chars", "perplexity", threshold.alias("threshold"),
                    (F.col("perplexity") <= threshold).alias("keep")))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents labelled good and not labelled toxic."""
    return labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity, threshold and verdict for every document, learned from the labelled good ones."""
    return classify_quality(load(spark, folder, "documents"), trusted_documents(load(spark, folder, "labels")))
