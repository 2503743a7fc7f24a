"""The whole corpus pipeline on a small made-up corpus in which every stage has something to do."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

import corpus_pipeline
from trialscope.llm import tokens

WORDS = "the cat sat on a mat while seven dogs slept under old trees near some quiet river bank at noon and rain fell".split()
MENU = "the quiet river bank under old trees"


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Documents 0 to 79 are labelled good, 80 and 81 are junk, 82 copies 0 with one word changed, 83 to 86 share a line, 87 holds an address."""
    rng = np.random.default_rng(5)
    plain = lambda: " ".join(rng.choice(WORDS, 300)) + "."
    texts = {n: plain() for n in range(80)} | {80: "!!#$ XX%% QQ&& " * 40, 81: "zxqj kkvw " * 60, 82: None}
    texts[82] = texts[0].replace(" ", " so ", 1)
    texts |= {n: f"{plain()}\n{MENU}" for n in range(83, 87)} | {87: f"write to someone@mail.example {plain()}", 88: None, 89: ""}
    made = tempfile.mkdtemp(prefix="corpus-")
    rows = [(n, text, "en", "web", len(text or "")) for n, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{made}/documents.parquet")
    spark.createDataFrame([(n, int(n < 80), 0) for n in range(82)], "doc_id long, quality int, toxic int").write.parquet(f"{made}/labels.parquet")
    return made


def test_each_stage_changes_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text or "") for r in docs.collect())
    start = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert seen["quality"].items() <= start.items()
    gone = start.keys() - seen["quality"].keys()
    assert {80, 81} <= gone and len(gone) <= 4 and max(gone) == 81 and 0 not in gone
    assert {n for n, text in seen["lines"].items() if text != (start[n] or "")} == {83, 84, 85} and MENU not in seen["lines"][83]
    assert seen["lines"].keys() - seen["near_duplicates"].keys() == {82}
    assert {n for n, text in seen["personal_data"].items() if text != seen["lines"][n]} == {87} and "@" not in seen["personal_data"][87]


def test_sequences_hold_the_text_of_the_last_stage(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    sequences = corpus_pipeline.run(spark, folder).collect()
    held = {p.doc_id: tokenizer.decode(r.ids[p.offset:p.offset + p.length - 1]).replace("</w>", "") for r in sequences for p in r.pieces}
    assert set(range(83, 90)) <= held.keys() <= set(range(90)) - {80, 81, 82} and len(held) >= 85
    assert held[88] == held[89] == "" and held[87].startswith("write to [ removed ] ") and MENU not in held[83][-50:] and held[86].strip().endswith(MENU)
