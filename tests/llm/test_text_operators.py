"""Text operators against plain Python versions, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import re
import tempfile
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from trialscope.llm import chunks, lines, near_duplicates, packing, personal_data, text_quality, tokens, warc

WORDS = "the cat sat on a mat while seven dogs slept under old trees near some quiet river bank at noon".split()


def _texts() -> list[str | None]:
    """Made-up texts: copies, small changes, shared lines, personal data, odd characters, null and empty."""
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, 60)) for _ in range(6)]
    near = [b.replace(" cat ", " fox ", 1) for b in base[:3]]
    menu = "Home | Products | Contact us today"
    return [*base, *near, base[0].upper(), *(f"{b}\n{menu}\n{b[:40]}" for b in base[3:]), f"  {menu.upper()} ", None, "", "word",
            "Ça va? naïve İstanbul ΑΣ 漢字 🙂 <|endoftext|> it's\x1cx\x85y", "mail a@b.example x 1.2.3.4 +1 (222) 333-4444 4111 1111 1111 1111", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en", "clash") for n, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], "doc_id long, text string, lang string, row string")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokens.vocabulary_path())


def test_ids_and_decoded_text_are_those_of_the_tokenizer(docs, tokenizer):
    found = {r.doc_id: (bytes(r.ids), bytes(r.decoded).decode()) for r in chunks.encode_documents(docs).collect()}
    for n, text in enumerate(_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[n] == (np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)), text


def test_reused_chunks_join_exactly_wherever_they_were_cut(tokenizer):
    text = " ".join(WORDS * 3).encode()
    encode = tokens.text_encoder(tokens.vocabulary_path()).encode
    for start, end in combinations(range(0, len(text), 37), 2):
        part = encode(text[start:end].decode())
        assert chunks.joined_ids(text, [(start, end - start, part)], encode) == encode(text.decode())


def test_repeated_lines_stay_only_in_the_last_document(docs):
    found = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    keeper = max(n for n, text in enumerate(_texts()) if text and "products" in text.lower())
    for n, text in enumerate(_texts()):
        kept = [line for line in (text or "").split("\n") if n == keeper or "products" not in line.lower()]
        assert (found[n].text, found[n].n_dropped, found[n].row) == ("\n".join(kept), (text or "").count("\n") + 1 - len(kept), "clash")
    assert found[None].text == "no id"


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs):
    sets = {}
    for n, text in enumerate(_texts()):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower() if (text or "").isascii() else text)
        sets[n] = {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    component = {n: n for n in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {n: (len(sets[n]), component[n]) for n in sets}


def test_pieces_fill_sequences_without_gaps(docs):
    pieces = packing.token_pieces(docs, capacity=64).drop("ids")
    packed = packing.pack_pieces(pieces, capacity=64).collect()
    assert len(packed) == pieces.count()
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in packed) // 64) + 1


def test_a_document_and_its_longer_version_are_linked_whatever_their_smallest_values(spark):
    # The longer set has 200 values more, all of them smaller than the 800 in common.
    sets = spark.createDataFrame([(1, list(range(200, 1000))), (2, list(range(1000))), (3, [5000])], "doc long, set array<long>")
    members = spark.createDataFrame([(7, n, 3) for n in (1, 2, 3)], "key long, doc long, centre long")
    measured = spark.createDataFrame([], "a long, b long, distance double, linked boolean")
    groups = spark.createDataFrame([(n, n) for n in (1, 2, 3)], "doc long, component long")
    found = near_duplicates._left_links(members, measured, groups, sets, 80).collect()
    assert [(r.a, r.b) for r in found] == [(1, 2)]


def test_a_document_without_a_measured_distance_meets_those_near_the_centre(spark):
    sets = spark.createDataFrame([(1, list(range(420))), (2, list(range(340))), (3, list(range(150, 420)))], "doc long, set array<long>")
    members = spark.createDataFrame([(7, n, 3) for n in (1, 2, 3)], "key long, doc long, centre long")
    measured = spark.createDataFrame([(3, 1, 0.36, False)], "a long, b long, distance double, linked boolean")
    groups = spark.createDataFrame([(n, n) for n in (1, 2, 3)], "doc long, component long")
    found = near_duplicates._left_links(members, measured, groups, sets, 80).collect()
    assert {(r.a, r.b) for r in found} == {(1, 2)}


def test_packing_stage_writes_the_ids_of_every_document(spark, docs, tokenizer):
    expected = sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for text in [*_texts(), "no id", "no id"])
    again = docs.union(docs.filter("doc_id is null"))
    found: dict[tuple, list[int]] = {}
    for r in corpus_pipeline.pack_sequences(spark, again, "").collect():
        assert r.length == len(r.ids) <= packing.SEQUENCE_TOKENS and sum(p.length for p in r.pieces) == r.length
        for p in r.pieces:
            key = (p.doc_id, (r.sequence_id, p.offset) if p.doc_id is None else 0)
            found.setdefault(key, []).append((p.piece, r.ids[p.offset:p.offset + p.length]))
    assert sorted([i for _, part in sorted(parts) for i in part] for parts in found.values()) == expected


def test_fullest_sequence_closes_first():
    places = list(packing.best_fit([6, 8, 7, 2, 4], 10, 2))
    assert places[3] == (2, 7) and places[4] == (0, 6)  # 8 was closed to open 7


def test_personal_data_is_masked_and_learned_from_its_context(spark):
    # Made-up numbers: the words before them always announce a phone.
    rows = [(n, f"please call +1 (222) 333-44{n:02d} now") for n in range(60)] + [(90, "please call 0800-555-777 now"), (91, None), (92, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(spans) == 61 and (spans[90].kind, spans[90].value, spans[90].seed) == ("phone", "0800-555-777", False)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, "#").collect()}
    assert masked[5] == masked[90] == "please call # now" and masked[91] is None and masked[92] == ""


def test_numbers_are_learned_after_one_word_after_other_numbers_and_in_groups(spark):
    # Made-up numbers: "tel" always announces a phone.
    rows = [(n, f"tel +1 (222) 333-44{n:02d} now") for n in range(60)]
    odd = {90: "Tel 12345678", 91: "tel 5550101 tel 5550102", 92: "tel (555) 123-4567.", 93: "my tel" + " " * 200 + "5550103 x",
           94: "room 12 tel 555 01 04, 7 days", 95: "tel 5550105 10.0.0.1"}
    docs = spark.createDataFrame([*rows, *odd.items(), (91, odd[91])], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, "#").collect()}
    assert {n: masked[n] for n in odd} == {90: "Tel #", 91: "tel # tel #", 92: "tel #.", 93: "my tel" + " " * 200 + "# x",
                                           94: "room 12 tel #, 7 days", 95: "tel # #"}


def test_learned_numbers_lead_to_new_contexts(spark):
    # Made-up numbers: "tel" announces phones, and "ring" only ever stands before numbers known from "tel".
    rows = [(n, f"tel +1 (222) 333-44{n:02d} now") for n in range(60)] + [(100 + n, f"tel 55501{n:02d} x") for n in range(30)]
    rows += [(200 + n, f"ring 55501{n:02d} x") for n in range(30)] + [(300, "ring 7770199 x"), (301, "room 7770199 x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, "#").collect()}
    assert [masked[n] for n in (0, 100, 229, 300, 301)] == ["tel # now", "tel # x", "ring # x", "ring # x", "room 7770199 x"]


def test_fixed_patterns_are_the_plain_ones(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
             "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def luhn(digits: str) -> bool:
        doubled = [int(c) * (1 + n % 2) for n, c in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    # Random texts, made up from characters that the patterns care about.
    rng = np.random.default_rng(8)
    parts = ["a@b.c", "1.2.3.4", "+1 222 333 44", "4111 1111 1111 1111", "é", *"@..--+%_ ()\n0123456789aZ"]
    texts = ["".join(rng.choice(parts, 60)) for _ in range(300)]
    found = {n: set() for n in range(300)}
    for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("seed").collect():
        found[r.doc_id].add((r.kind, r.start, r.end))
    for n, text in enumerate(texts):
        assert found[n] == {(kind, *m.span()) for kind, pattern in plain.items() for m in re.finditer(pattern, text) if valid(kind, m[0])}, text


def test_long_texts_take_time_in_proportion(spark):
    lines_of = lambda doc, n: "\n".join(f"a common line number {k}" if k % 2 else f"write to a{k}@d{doc}.example" for k in range(n))
    docs = spark.createDataFrame([(doc, lines_of(doc, 40_000)) for doc in range(3)], "doc_id long, text string")
    kept = {r.doc_id: (r.n_lines, r.n_dropped, len(r.text)) for r in lines.drop_repeated_lines(docs).collect()}
    assert kept == {doc: (40_000, 20_000 * (doc < 2), kept[doc][2]) for doc in range(3)}
    masked = personal_data.mask_personal_data(docs.filter("doc_id = 0"), "#").first().text
    assert masked.count("write to #\n") == 20_000 and "@" not in masked


def test_odd_texts_are_rejected_and_plain_ones_kept(spark):
    rng = np.random.default_rng(5)
    rows = [(n, " ".join(rng.choice(WORDS, 80)) + ".", "en" if n % 2 else None) for n in range(80)]
    rows += [(100, "!!#$ XX%% QQ&& " * 40, "en"), (101, None, "en"), (102, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.keep for r in text_quality.classify_quality(docs, docs.filter("doc_id < 60").select("doc_id")).collect()}
    assert len(found) == 83 and not found[100] and found[101] and found[102]
    assert np.mean([found[n] for n in range(60, 80)]) > 0.9
    assert all(r.keep for r in text_quality.classify_quality(docs, docs.limit(0).select("doc_id")).collect())


def test_archives_give_back_every_page(spark):
    long_page = "<p>é</p>" * 300
    pages = [(1, "http://a.example/x y", long_page), (2, None, long_page), (3, "http://b.example", "short"), (4, "u", "short"), (5, "v", None), (9, "w", long_page)]
    folder = f"{tempfile.mkdtemp(prefix='warc-')}/archive"
    manifest = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, shard_bytes=3000, file_bytes=200)
    assert manifest.agg({"records": "sum"}).first()[0] == 6 and manifest.count() > 2
    found = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 9) if page_id in (1, 2) else ("response", None))


def test_an_outlying_id_leaves_the_others_spread(spark):
    pages = [(n, None, "x" * 100) for n in range(1000)] + [(10**15, None, "y" * 5000), (-5, None, None)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="warc-")
    shards = [sorted((r.shard, r.records) for r in warc.write_archive(table, f"{folder}/{n}", shard_bytes=5000).collect())
              for n, table in enumerate((rows, rows.repartition(5)))]
    assert shards[0] == shards[1] == [(0, 51), *((k, 50) for k in range(1, 20)), (20, 1)]
    assert warc.read_archive(spark, f"{folder}/0").count() == 1002
    assert warc.write_archive(rows.limit(0), f"{folder}/none").count() == 0 == warc.read_archive(spark, f"{folder}/none").count()
