"""Personal data in documents: fixed patterns, and more learned from where they stand.

E-mail addresses, IP addresses, card and phone numbers found by pattern are the
seeds. The words before them are contexts; other tokens with digits that stand in
the same contexts are candidates. Contexts and tokens form a graph on which trust
flows from the seeds to their contexts and on to unseen tokens, a few times over.
Tokens in contexts that hold almost only one kind of personal data are taken as
that kind. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.session import materialize
from trialscope.sources.tables import load

# Possessive repeats and look-behinds keep each search linear in the length of the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

# Any token with a digit.
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# Tokens of digits, brackets and signs that follow each other are groups of one number, unless a mark ends the first.
GROUP = r"^[(+]*+[0-9][0-9()+./-]*+(?<![.])$"
LAST_GROUP = r"^[(+]*+[0-9][0-9()+./-]*+[.,;:!?)\]}'\"]*+$"

ROUNDS = 5       # how often trust goes from contexts to values and back
TRUST = 0.9      # share of a context's tokens that must be of one kind
SEEDS = 5        # distinct trusted values that a context needs
TOKEN_CHARS = 6  # shorter tokens are not taken


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    parts = F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))

    def weighed(digit: Column, place: Column) -> Column:
        number = digit.cast("int")
        doubled = F.when((size - place) % 2 == 0, 2 * number).otherwise(number)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    luhn = F.aggregate(F.transform(F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0)), weighed), F.lit(0), lambda total, n: total + n)
    return (F.when(kind == "ip", parts)
            .when(kind == "card", F.when(size.between(16, 19), luhn % 10 == 0).otherwise(False))
            .when(kind == "phone", size.between(8, 15))
            .otherwise(True))


def _matches(texts: DataFrame) -> DataFrame:
    """Every match of every kind, and every token, with its place and the words before it."""
    needs = {"email": "@", "phone": "+"}

    def found(kind: str, pattern: str) -> Column:
        sign = F.instr("text", needs[kind]) > 0 if kind in needs else F.lit(True)
        pairs = F.arrays_zip(F.split("text", pattern, -1).alias("between"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"))
        return F.struct(F.lit(kind).alias("kind"), F.when(sign, pairs).alias("pairs"))

    kinds = F.explode(F.array(*(found(k, p) for k, p in (KINDS | {"token": TOKEN}).items()))).alias("found")
    # The end of the text since the last match, however much space follows it.
    space = F.when(F.right("between", F.lit(1)).rlike(r"\s"), " ").otherwise("")
    near = F.concat(F.right(F.rtrim("between"), F.lit(80)), space)
    rows = (texts.filter(F.col("text").rlike("[0-9@]")).select("doc_id", "row", kinds)
            .select("doc_id", "row", "found.kind", F.posexplode("found.pairs").alias("number", "pair"))
            .select("doc_id", "row", "kind", "number", F.col("pair.between").alias("between"), F.col("pair.value").alias("value"))
            .filter(F.col("value").isNotNull())
            .select("doc_id", "row", "kind", "number", "value", F.char_length("between").alias("gap"), F.char_length("value").alias("size"),
                    (F.octet_length("between") + F.octet_length("value")).alias("bytes"), near.alias("near"), F.when(F.col("between").rlike(r"^\x20++$"), F.col("between")).alias("space")).distinct())
    text = Window.partitionBy("doc_id", "row", "kind").orderBy("number")
    so_far = text.rowsBetween(Window.unboundedPreceding, 0)
    end, last_byte = F.sum(F.col("gap") + F.col("size")).over(so_far), F.sum("bytes").over(so_far)
    # Two matches back there are two words, if the text has them.
    earlier = lambda name, back: F.lag(name, back, "").over(text)
    reach = F.concat(F.right(earlier("value", 2), F.lit(80)), earlier("near", 1), F.right(earlier("value", 1), F.lit(80)), "near")
    before = F.lower(F.regexp_extract(F.right(F.rtrim("reach"), F.lit(80)), r"(?:\S+\s+)?\S+\s*$", 0))
    return (rows.withColumns({"end": end, "reach": reach, "byte": last_byte - F.octet_length("value")})
            .withColumn("start", F.col("end") - F.col("size"))
            .filter(_valid(F.col("kind"), F.col("value")))
            .withColumn("before", F.regexp_replace(F.trim(before), r"\s+", " ")).drop("number", "gap", "size", "bytes", "near", "reach"))


def _apart(matches: DataFrame) -> DataFrame:
    """Tokens that overlap no seed, groups of one number joined, without the punctuation after them."""
    seed = F.col("kind") != "token"
    text, back = (Window.partitionBy("doc_id", "row").orderBy(*(order(c) for c in ("start", "end", seed))) for order in (F.asc, F.desc))
    # Both windows only look at what came before them, which takes time in proportion to a text's matches.
    left = F.max(F.when(seed, F.col("end"))).over(text.rowsBetween(Window.unboundedPreceding, -1))
    right = F.min(F.when(seed, F.col("start"))).over(back.rowsBetween(Window.unboundedPreceding, -1))
    alone = (matches.withColumn("left", left).withColumn("right", right)
             .filter(~seed & (F.coalesce("left", F.lit(0)) <= F.col("start")) & (F.coalesce("right", F.col("end")) >= F.col("end"))))
    follows = ((F.lag("end").over(text) + F.char_length("space") == F.col("start"))
               & F.lag(F.col("value").rlike(GROUP)).over(text) & F.col("value").rlike(LAST_GROUP))
    joined = (alone.withColumn("opens", ~F.coalesce(follows, F.lit(False)))
              .withColumn("number", F.sum(F.col("opens").cast("int")).over(text))
              .withColumn("part", F.when(F.col("opens"), F.col("value")).otherwise(F.concat("space", "value")))
              .groupBy("doc_id", "row", "number")
              .agg(F.min("start").alias("start"), F.min("byte").alias("byte"), F.min_by("before", "start").alias("before"),
                   F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts")))
    bare = F.regexp_replace(F.array_join("parts.part", ""), r"[.,;:!?)\]}'\"]+$", "")
    return (joined.select("doc_id", "row", F.lit("token").alias("kind"), "start", "byte", "before", bare.alias("value"))
            .withColumn("end", F.col("start") + F.char_length("value"))
            .filter(F.char_length("value") >= TOKEN_CHARS))


def _contexts(rows: DataFrame) -> DataFrame:
    """Each row once for the word before it and once for the two words before it."""
    return (rows.filter(F.col("before") != "")
            .withColumn("context", F.explode(F.array_distinct(F.array("before", F.substring_index("before", " ", -1))))))


def learned_contexts(seeds: DataFrame, tokens: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, least: int = SEEDS) -> DataFrame:
    """``context, kind`` of the contexts that hold almost only one kind.

    Both tables have ``value`` and ``before``, seeds also ``kind``. A context's score is
    the mean trust of its distinct values. A seed's trust is 1. That of any other
    value is the mean score of its contexts. Once a context scores ``trust`` or more and
    holds ``least`` values with a trust of 1, its values are trusted like seeds
    from then on, and so lead to contexts in which no seed ever stood.
    """
    known = _contexts(seeds).select("context", "kind", F.xxhash64("value").alias("value")).distinct()
    graph = materialize(_contexts(tokens).select("context", F.xxhash64("value").alias("value")).distinct())
    sizes = materialize(known.select("context", "value").union(graph).groupBy("context").agg(F.count("*").alias("size")))
    seeded = materialize(known.groupBy("context", "kind").agg(F.count("*").cast("double").alias("trust"), F.count("*").alias("sure")))
    held = seeded
    for number in range(rounds):
        scores = materialize(held.groupBy("context", "kind").agg(F.sum("trust").alias("trust"), F.sum("sure").alias("sure")).join(sizes, "context")
                             .select("context", "kind", (F.col("trust") / F.col("size")).alias("score"), "sure")
                             .withColumn("learned", (F.col("score") >= trust) & (F.col("sure") >= least)))
        if number + 1 < rounds:
            trusted = (graph.join(scores, "context").groupBy("kind", "value")
                       .agg(F.when(F.bool_or("learned"), 1.0).otherwise(F.avg("score")).alias("trust")))
            held = seeded.union(graph.join(trusted, "value").groupBy("context", "kind")
                                .agg(F.sum("trust").alias("trust"), F.count_if(F.col("trust") == 1).alias("sure")))
    return scores.filter("learned").select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every span of personal data, one row each.

    Reads ``doc_id`` and ``text``. Returns ``doc_id, row, kind, start, end, byte,
    value, seed``: ``row`` is a hash of the text, which tells rows with one ``doc_id``
    apart; places are in code points, end exclusive; ``byte`` is where the span starts
    in UTF-8; ``seed`` says whether a fixed pattern found it. The context of a token is
    the one or two words before it, as far as they lie within 80 characters. Repeated rows give their spans once. Rows without ``doc_id``
    and null and empty texts have none.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("row"), "text")
    matches = materialize(_matches(texts))
    seeds, tokens = matches.filter(F.col("kind") != "token"), materialize(_apart(matches))
    contexts = learned_contexts(seeds, tokens)
    learned = (_contexts(tokens.drop("kind")).join(contexts, "context")
               .groupBy("doc_id", "row", "start", "end", "byte", "value").agg(F.min("kind").alias("kind")))
    columns = ["doc_id", "row", "kind", "start", "end", "byte", "value"]
    return (seeds.select(*columns, F.lit(True).alias("seed")).distinct()
            .union(learned.select(*columns, F.lit(False).alias("seed"))))


def mask_personal_data(docs: DataFrame, mask: str = "[removed]") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by ``mask``; all rows and columns stay."""
    spans = find_personal_data(docs).withColumn("end", F.col("byte") + F.octet_length("value"))
    text = Window.partitionBy("doc_id", "row").orderBy("byte", "end")
    opens = (F.col("byte") >= F.coalesce(F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).cast("int")
    joined = (spans.withColumn("opens", opens).withColumn("span", F.sum("opens").over(text))
              .groupBy("doc_id", "row", "span").agg(F.min("byte").alias("start"), F.max("end").alias("end"))
              .groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    # The text between two spans, from the end of one to the start of the next. Bytes are found at once,
    # characters only by counting from the start of the text.
    whole = docs.select("doc_id", F.xxhash64("text").alias("row"), F.col("text").cast("binary").alias("raw"),
                        F.struct(*(f"`{name}`" for name in docs.columns if name != "text")).alias("rest"))
    starts = F.concat(F.col("spans.start"), F.array(F.octet_length("raw").cast("long")))
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    pieces = F.zip_with(ends, starts, lambda end, start: F.substring("raw", (end + 1).cast("int"), (start - end).cast("int")).cast("string"))
    masked = F.when(F.col("spans").isNull(), F.col("raw").cast("string")).otherwise(F.array_join(pieces, mask))
    return (whole.join(joined, ["doc_id", "row"], "left")
            .select(*(masked.alias("text") if name == "text" else F.col(f"rest.`{name}`") for name in docs.columns)))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = load(spark, folder, "documents")
    order = reduce(lambda when, k: when.when(F.col("kind") == k[1], k[0]), enumerate(KINDS), F.when(F.lit(False), -1))
    written = F.concat_ws(":", "kind", "start", "end")
    joined = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: s["written"]), ",")
    span = F.struct(order.alias("order"), "start", "end", written.alias("written"))
    found = find_personal_data(docs).groupBy("doc_id", "row").agg(
        *(F.count_if(F.col("seed") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS),
        joined(F.collect_list(F.when(F.col("seed"), span))).alias("base"), joined(F.collect_list(span)).alias("spans"))
    return (docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("row")).join(found, ["doc_id", "row"], "left")
            .select("doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS),
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans")))
