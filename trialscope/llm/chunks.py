"""Encoding and decoding of a corpus whose documents share passages.

A rolling hash over the last 32 bytes cuts every text where the text itself says
so; equal passages therefore fall into equal chunks wherever they stand. A chunk
that occurs more than once is encoded once, in the first document that holds it,
and its ids are handed to the others. A cut may fall within a word, so the ends of
a reused chunk are encoded again together with the text beside them: as many words
as it takes for the rest to agree exactly with the chunk's ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.tokens import text_encoder, vocabulary_path
from trialscope.session import materialize
from trialscope.sources.tables import load

CUT_BITS = 10      # a cut about every 2**10 bytes
LEAST_BYTES = 256

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_BLANKS = re.compile(b"[ \n]+")


def cuts(raw: bytes, bits: int = CUT_BITS, least: int = LEAST_BYTES) -> list[int]:
    """Where a text is cut, from 0 to its length; never within a character."""
    data = np.frombuffer(raw, np.uint8)
    rolling = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):  # each round doubles the bytes that a hash covers
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
    ends = np.flatnonzero(rolling[:-1] >> np.uint32(32 - bits) == 0) + 1
    ends = ends[data[ends] & 0xC0 != 0x80]
    places, at = [0], 0
    while (at := int(np.searchsorted(ends, places[-1] + least))) < len(ends):
        places.append(int(ends[at]))
    return [*places, len(raw)] if len(raw) > places[-1] else places


def agreeing_core(raw: bytes, ids: bytes, encode: Callable[[str], bytes]) -> tuple[int, int, bytes] | None:
    """The part of a chunk whose ids hold in any surroundings, as ``start, end, ids``; ``None`` if there is none.

    Words are left out at both ends, more and more of them until the ids of what is
    left out are the first and last ids of the chunk.
    """
    blanks = [m.span() for m in _BLANKS.finditer(raw)]
    words = 1
    while 2 * words <= len(blanks):
        start, end = blanks[words - 1][0], blanks[-words][1]
        head, tail = encode(raw[:start].decode()), encode(raw[end:].decode())
        if len(head) + len(tail) <= len(ids) and ids.startswith(head) and ids.endswith(tail):
            return start, end, ids[len(head):len(ids) - len(tail)]
        words *= 2
    return None


def joined_ids(raw: bytes, reused: list[tuple[int, int, bytes]], encode: Callable[[str], bytes]) -> bytes:
    """Ids of a whole text of which some chunks, given as ``start, length, ids``, are encoded already."""
    parts, done = [], 0
    for start, length, ids in sorted(reused):
        core = agreeing_core(raw[start:start + length], ids, encode)
        if core:
            parts += [encode(raw[done:start + core[0]].decode()), core[2]]
            done = start + core[1]
    return b"".join([*parts, encode(raw[done:].decode())])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, row, text in zip(*(batch.column(k) for k in range(3)), strict=True):
            raw = (text.as_py() or "").encode()
            places = cuts(raw) if raw else []
            doc, number, view = doc_id.as_py(), row.as_py(), memoryview(raw)
            rows += [(doc, number, a, b - a, hashlib.blake2b(view[a:b], digest_size=16).digest()) for a, b in zip(places, places[1:])]
        if rows:
            doc, number, start, length, chunk = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(number, pa.int64()), pa.array(start, pa.int32()),
                                              pa.array(length, pa.int32()), pa.array(chunk, pa.binary())], ["doc_id", "row", "start", "length", "chunk"])


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        packed = [pack.compress((text.as_py() or "").encode()) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["doc_id", "row", "packed"])


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids and decoded text of each document.

    Reads ``doc_id`` (an integer) and ``text``. Returns ``doc_id, ids, decoded``
    for each row: ids as little-endian unsigned 32-bit integers, the decoded text
    in UTF-8, both equal to what the vocabulary's tokenizer gives for the whole
    text. Null and empty texts have none. Rows without ``doc_id`` are left out.
    """
    path = vocabulary_path(vocabulary)

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, unpack = text_encoder(path).encode, zstandard.ZstdDecompressor()
        for batch in batches:
            chunks, ids = [], []
            for packed, wanted in zip(batch.column("packed"), batch.column("wanted"), strict=True):
                raw = unpack.decompress(packed.as_py())
                for part in wanted.as_py():
                    chunks.append(part["chunk"])
                    ids.append(encode(raw[part["start"]:part["start"] + part["length"]].decode()))
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.binary()), pa.array(ids, pa.binary())], ["chunk", "ids"])

    def join_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, unpack = text_encoder(path), zstandard.ZstdDecompressor()
        for batch in batches:
            docs_done, all_ids, decoded, held = [], [], [], 0
            for doc_id, packed, reused in zip(*(batch.column(c) for c in ("doc_id", "packed", "reused")), strict=True):
                parts = {(r["start"], r["length"], r["ids"]) for r in reused.as_py() or ()}
                ids = joined_ids(unpack.decompress(packed.as_py()), list(parts), encoder.encode)
                docs_done.append(doc_id.as_py())
                all_ids.append(ids)
                decoded.append(encoder.decode(ids))
                held += len(ids)
                if held > 16_000_000:
                    yield _encoded(docs_done, all_ids, decoded)
                    docs_done, all_ids, decoded, held = [], [], [], 0
            yield _encoded(docs_done, all_ids, decoded)

    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), "text")
    cut = texts.mapInArrow(_cut, "doc_id long, row long, start int, length int, chunk binary")
    # Both joins below need the texts dealt out by the same keys. With the filter that the inner join would add on its
    # own they need the very same rows, and Spark shuffles the texts once.
    packed = (texts.mapInArrow(_compress, "doc_id long, row long, packed binary")
              .filter(F.col("doc_id").isNotNull() & F.col("row").isNotNull()))
    shared = materialize(cut.groupBy("chunk").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "start", "length")).alias("first"))
                         .filter(F.col("n") > 1).select("chunk", "first.*"))
    wanted = shared.groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "length", "chunk")).alias("wanted"))
    encoded = (packed.join(wanted.hint("merge"), ["doc_id", "row"]).select("packed", "wanted")
               .mapInArrow(encode_chunks, "chunk binary, ids binary").dropDuplicates(["chunk"]))
    reused = cut.join(encoded, "chunk").groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "length", "ids")).alias("reused"))
    return (packed.join(reused.hint("merge"), ["doc_id", "row"], "left").select("doc_id", "packed", "reused")
            .mapInArrow(join_chunks, "doc_id long, ids binary, decoded binary"))


def _encoded(doc_ids: list, ids: list, decoded: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                      ["doc_id", "ids", "decoded"])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoded text."""
    encoded = encode_documents(load(spark, folder, "documents"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
