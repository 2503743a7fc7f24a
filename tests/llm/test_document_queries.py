"""The registered jobs over whole tables against plain Python versions of every column."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from trialscope.llm import chunks, lines, near_duplicates, packing, personal_data, tokens, warc
from trialscope.sources.tables import load


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in load(spark, odd, "documents").collect()}


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    return {n: e.ids for n, e in zip(texts, _tokenizer().encode_batch(list(texts.values()), add_special_tokens=False), strict=True)}


def _tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _rows(table, *columns: str) -> dict:
    rows = table.select(*columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_archived_pages(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in load(spark, odd, "pages").collect()}
    last = {payload: n for n, payload in sorted(pages.items())}
    expected = {}
    for n, payload in pages.items():
        revisit = len(payload) >= 1000 and last[payload] != n
        expected[n] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last[payload] if revisit else None)
    assert _rows(warc.archived_pages(spark, odd), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_encoded_documents(spark, odd, ids):
    decoded = _tokenizer().decode_batch(list(ids.values()), skip_special_tokens=False)
    expected = {n: (len(i), _sha(np.array(i, "<u4").tobytes()), _sha(text)) for (n, i), text in zip(ids.items(), decoded, strict=True)}
    assert _rows(chunks.encoded_documents(spark, odd), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_documents_without_repeated_lines(spark, odd, texts):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    for n, text in texts.items():
        for line in text.split("\n"):
            held[key(line)].add(n)
    expected = {}
    for n, text in texts.items():
        cut = text.split("\n")
        kept = [line for line in cut if len(key(line)) < 20 or len(held[key(line)]) < 3 or max(held[key(line)]) == n]
        expected[n] = (len(cut), len(cut) - len(kept), _sha("\n".join(kept)))
    assert _rows(lines.documents_without_repeated_lines(spark, odd), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_packed_documents(spark, odd, ids):
    rows = packing.packed_documents(spark, odd).collect()
    expected = {}
    for n, i in ids.items():
        whole = [*i, 0]
        for piece, start in enumerate(range(0, len(whole), 2048)):
            part = np.array(whole[start:start + 2048], "<u4")
            expected[n, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert len(rows) == len(expected) and {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)]).tolist()
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1.02 * sum(length for _, length, _ in expected.values()) / 2048 + 1


def test_near_duplicate_documents(spark, odd, texts):
    sets = {}
    for n, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[n] = frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))
    by_size = sorted((n for n in sets if sets[n]), key=lambda n: len(sets[n]))
    component = {n: n for n in sets}

    def root(n: int) -> int:
        while component[n] != n:
            n = component[n]
        return n

    for k, a in enumerate(by_size):
        for b in by_size[k + 1:]:
            if 80 * len(sets[b]) > 100 * len(sets[a]):
                break
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    expected = {n: (len(sets[n]), root(n), root(n) == n) for n in sets}
    assert _rows(near_duplicates.near_duplicate_documents(spark, odd), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_personal_data_in_documents(spark, odd, texts):
    found = _rows(personal_data.personal_data_in_documents(spark, odd), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    emails = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    for n, text in texts.items():
        places = [m.span() for m in emails.finditer(text)]
        assert found[n][0] == len(places)
        spans = found[n][5].split(",") if found[n][5] else []
        assert [s for s in spans if s.startswith("email:")][:len(places)] == [f"email:{a}:{b}" for a, b in places] or len(spans) > sum(found[n][:4])
        if len(spans) == sum(found[n][:4]):
            assert found[n][4] == _sha(",".join(spans))
    assert found.keys() == texts.keys()
