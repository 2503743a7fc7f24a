"""Spelling variants, source divergence and sharding against plain Python versions, on small made-up tables with odd rows."""

from __future__ import annotations

import re
import tempfile
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from trialscope.llm import sharding, source_divergence, spelling
from trialscope.llm.transducer import minimal_transducer

SYLLABLES = "an the shé ing Ört tion ou er".split()


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character tells two words apart."""
    if len(a) > len(b):
        a, b = b, a
    cut = lambda word, k, more: word[:k] + word[k + more:]
    return a != b and (len(a) == len(b) and any(cut(a, k, 1) == cut(b, k, 1) for k in range(len(a)))
                       or len(a) + 1 == len(b) and any(a == cut(b, k, 1) for k in range(len(b))))


@pytest.fixture(scope="module")
def counted_words() -> dict[str, int]:
    """Made-up words with many anagrams, and slips of them."""
    rng = np.random.default_rng(4)
    words: Counter = Counter()
    for _ in range(60):
        word = "".join(rng.choice(SYLLABLES, 3)).lower()
        words[word] += int(rng.integers(3, 40))
        for _ in range(4):
            k = int(rng.integers(0, len(word)))
            words[word[:k] + str(rng.choice(["", "x", word[k] * 2, "e"])) + word[k + 1:]] += int(rng.integers(1, 9))
    return {**words, "aaaaa": 5, "aaaab": 5, "aaaac": 10, "rare": 9, "seldom": 2, "x" * 3000: 3, "x" * 3001: 7}


def test_variants_equal_a_comparison_of_all_words(spark, counted_words):
    rows = [(word, "clash", n) for n, word in enumerate(w for w, count in counted_words.items() for _ in range(count))] + [(None, None, None)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, form string, n int")).collect()}
    kept = {w: n for w, n in counted_words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if _near(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 2 * kept[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert {w: (r.n, r.n_near, r.form, r.form_n, r.root) for w, r in found.items()} == {
        w: (kept[w], len(near[w]), form[w], kept.get(form[w]), root(w)) for w in kept}


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éa ÀB-c1d\nE"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in spelling.document_words(docs).collect()] == [(1, "Éa"), (1, "Àb"), (1, "c"), (1, "d"), (1, "e")]


def test_a_transducer_numbers_its_words():
    rng = np.random.default_rng(2)
    words = sorted({"".join(rng.choice(SYLLABLES, int(rng.integers(1, 5)))).encode() for _ in range(500)})
    made = minimal_transducer(words)
    asked = [*words, b"", b"a", words[0] + b"x", words[-1][:-1], b"zz"]
    ends = np.cumsum([len(w) for w in asked])
    found = made.places(np.frombuffer(b"".join(asked), np.uint8), np.concatenate(([0], ends[:-1])), ends)
    assert found.tolist() == [words.index(w) if w in words else -1 for w in asked]
    assert len(made.arcs) < sum(map(len, words)) / 4


def _texts_by_source() -> list[tuple]:
    """Made-up texts whose words lean to one source or another; one source has no kept word, one language none at all."""
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(SYLLABLES, 2)) for _ in range(40)]
    rows = [(lang, source, " ".join(rng.choice(words[at:at + 25], 30)) + ". 12") for at, source in enumerate(["a", "b", None, "Ä"])
            for lang in ("en", "fr", None) for _ in range(6)]
    return [*rows, ("en", "empty", None), ("en", "empty", "once"), ("xx", "a", "lonely"), ("xx", "b", ""), ("fr", "a", "long " * 3000)]


def _divergence(rows: list[tuple], top: int) -> set[tuple]:
    terms = [((lang or "", source or ""), re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    groups = sorted({g for g, _ in terms})
    result = set()
    for lang in {g[0] for g in groups}:
        held = Counter(t for (of, _), found in terms if of == lang for t in set(found))
        kept = sorted(t for t, n in held.items() if n >= 3)

        def shares(of_group) -> list[int]:
            counts = Counter(t for g, found in terms if of_group(g) for t in found)
            total = sum(counts[t] for t in kept)
            return [1 + 1_000_000_000 * (counts[t] + 1) // (total + len(kept)) for t in kept]

        whole = shares(lambda g: g[0] == lang)
        p = {g: shares(lambda other, g=g: other == g) for g in groups if g[0] == lang}
        for g in p:
            used = {t for other, found in terms if other == g for t in found}
            apart = [((a - b) ** 2 // b, t) for a, b, t in zip(p[g], whole, kept) if t in used and a > b]
            pairs = [(sum((a - b) ** 2 // b for a, b in zip(p[g], p[other])), other[1]) for other in p if other != g]
            for part, items in (("term", sorted(apart, key=lambda x: (-x[0], x[1]))[:top]), ("pair", sorted(pairs, key=lambda x: (-x[0], x[1])))):
                result |= {(*g, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


def test_divergence_equals_a_plain_count(spark, monkeypatch):
    rows = _texts_by_source()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, place int")
    for terms, held, block in ((20_000, 300_000, 4_000_000), (7, 20, 50)):
        for name, value in (("RANGE_TERMS", terms), ("HELD_TERMS", held), ("HELD_WORDS", 10 * held), ("BLOCK_BYTES", block)):
            monkeypatch.setattr(source_divergence, name, value)
        found = source_divergence.source_divergence(docs, top=9).collect()
        assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == _divergence(rows, 9)


def _dealt(table, shards: int) -> dict[int, list]:
    rows = sorted(table.collect(), key=lambda r: (r.shard, r.slot))
    dealt = {shard: list(held) for shard, held in groupby(rows, key=lambda r: r.shard)}
    assert all([r.slot for r in held] == list(range(len(held))) for held in dealt.values())
    assert max(map(len, dealt.values())) - min(map(len, dealt.values())) <= (1 if len(rows) >= shards else 0)
    return dealt


def test_shards_hold_every_row_once_in_a_random_order_that_repeats(spark):
    rows = [(n, "é" * (n % 50), "x", n) for n in range(1003)] + [(2000, None, None, 7), (2001, "long " * 20_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, slot int")
    folder = tempfile.mkdtemp(prefix="shards-")
    written = _dealt(sharding.write_shards(docs, f"{folder}/one", 8, seed=5, bucket_bytes=10_000), 8)
    order = [r.doc_id for held in written.values() for r in held]
    assert len(written) == 8 and sorted(order) == sorted(r[0] for r in rows)
    assert {r.doc_id: (r.text, r.row) for held in written.values() for r in held} == {r[0]: r[1:3] for r in rows}
    assert abs(np.corrcoef(order[:1000], range(1000))[0, 1]) < 0.15
    again = _dealt(sharding.shuffled_shards(docs.repartition(3), 8, seed=5, bucket_bytes=10_000), 8)
    other = _dealt(sharding.shuffled_shards(docs, 8, seed=6, bucket_bytes=10_000), 8)
    assert order == [r.doc_id for held in again.values() for r in held] != [r.doc_id for held in other.values() for r in held]


def test_rows_that_repeat_an_id_are_spread(spark):
    docs = spark.createDataFrame([(None if n % 2 else 1, "same text") for n in range(900)] + [(2, "x")], "doc_id long, text string")
    dealt = _dealt(sharding.shuffled_shards(docs, 4, bucket_bytes=500), 4)
    assert Counter(r.doc_id for held in dealt.values() for r in held) == {None: 450, 1: 450, 2: 1}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert spelling.spelling_variants(spelling.document_words(empty)).count() == 0
    assert source_divergence.source_divergence(empty).count() == 0
    assert sharding.shuffled_shards(empty, 8).count() == 0
