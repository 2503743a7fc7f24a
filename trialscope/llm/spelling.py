"""Spelling variants among the words of a corpus, found by partition-and-enumerate signatures.

Two words are near when one inserted, deleted or replaced character tells them apart.
Such an edit leaves one half of the word as it is. The letters of the other half are a
multiset, a binary vector with a place for every letter and repeat: a letter more or less
changes one place of it, a replaced letter two. The alphabet is split into parts, and a
signature holds the half that stayed and all parts but as many as can have changed, for every
choice of those. So near words always have a signature in common: signatures are equi-joined,
and the edit distance is verified inside the join.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.lines import ascii_lower
from trialscope.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 4


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of letters in ``text``, A to Z in lower case. Null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def _in_part(part: int) -> Callable[[Column], Column]:
    return lambda letter: F.ascii(letter) % PARTS == part


def _signed(words: DataFrame, shorter: Column, changed: int) -> DataFrame:
    """A row for each signature of each word.

    ``shorter`` is the length of the shorter word of the pairs to be found, and
    ``changed`` the number of places in which the letters of the pairs differ.
    """
    length, half = F.char_length("word"), F.floor(shorter / 2).cast("int")
    back = (shorter - half).cast("int")
    signatures = []
    for side, kept, rest in ((0, F.left("word", half), F.substring("word", half + 1, length)),
                             (1, F.right("word", back), F.left("word", length - back))):
        letters = F.array_sort(F.split(rest, ""))
        parts = [F.xxhash64(F.filter(letters, _in_part(part))) for part in range(PARTS)]
        signatures += [F.xxhash64(F.lit(side), F.lit(number), shorter, kept, *(parts[p] for p in stay))
                       for number, stay in enumerate(combinations(range(PARTS), PARTS - changed))]
    return words.select("word", "n", F.explode(F.array(*signatures)).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words, each once in either direction, as ``word, n, near, near_n``.

    Reads distinct ``word`` and their count ``n``.
    """
    length = F.char_length("word")
    replaced, short, long = _signed(words, length, 2), _signed(words, length, 1), _signed(words, length - 1, 1)
    side = lambda signed, name: signed.select("signature", F.col("word").alias(f"word_{name}"), F.col("n").alias(f"n_{name}"))
    verified = F.levenshtein("word_a", "word_b", 1) == 1
    pairs = (side(replaced, "a").join(side(replaced, "b"), "signature").filter((F.col("word_a") < F.col("word_b")) & verified)
             .union(side(short, "a").join(side(long, "b"), "signature").filter(verified))
             .drop("signature").distinct())
    names = ["word", "n", "near", "near_n"]
    return (pairs.select("word_a", "n_a", "word_b", "n_b").toDF(*names)
            .union(pairs.select("word_b", "n_b", "word_a", "n_a").toDF(*names)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``: the last word that forms lead to.

    A form is more frequent than its word, so there are no circles. Each pass doubles the steps taken.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = materialize(reached.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"))
        if further.filter(F.col("onward").isNotNull()).isEmpty():
            return further.drop("onward")
        reached = further.drop("onward")


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, margin: float = 2) -> DataFrame:
    """The usual spelling of each word.

    Reads ``word``, one row for each time that it occurs. Words with fewer than
    ``min_letters`` characters or ``min_count`` rows are left out, and so are nulls.
    Returns ``word, form, root, n, n_near, form_n``: a word's form is the most
    frequent word near it (in a tie the first by code point) if that occurs at least
    ``margin`` (over 1) times as often, else null; its root is the last word that forms lead
    to, the word itself without one; ``n_near`` counts the words near it.
    """
    counted = materialize(words.filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                          .filter(F.col("n") >= min_count))
    # The smallest of these is the most frequent word, the first by code point in a tie.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    usual = (near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
             .withColumn("usual", -F.col("best.less") >= margin * F.col("n"))
             .select("word", "n_near", F.when(F.col("usual"), F.col("best.near")).alias("form"), F.when(F.col("usual"), -F.col("best.less")).alias("form_n")))
    usual = materialize(usual)
    return (counted.join(usual, "word", "left").join(_roots(usual.filter(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
