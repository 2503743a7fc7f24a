"""Packing of tokenised documents into training sequences of one fixed size.

Every document becomes the ids of its text and an end mark; only documents longer
than a sequence are cut. The pieces are then packed by online best fit with a
fixed number of open sequences: a piece goes where it leaves the least room, the
open sequences are found through a bitset keyed by free space, and when all are
open and none has room, the fullest is closed. Packing reads only lengths; the ids
follow once the places are known.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.tokens import text_encoder, vocabulary_path
from trialscope.session import materialize
from trialscope.sources.tables import load

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 16_384
PIECES_PER_GROUP = 16_000


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                 vocabulary: str | None = None) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    Reads ``doc_id`` and ``text``. Returns ``doc_id, piece, start, length, ids``,
    ids as little-endian unsigned 32-bit integers. A null or empty text gives one
    piece that holds the end mark alone. Repeated rows are pieces of their own.
    """
    path, end = vocabulary_path(vocabulary), end_id.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 16_000_000:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    kind = dict(docs.dtypes)["doc_id"]
    return (docs.select("doc_id", "text")
            .mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, piece, start, length, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
         pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])


def best_fit(lengths: Iterable[int], capacity: int, open_sequences: int) -> Iterator[tuple[int, int]]:
    """The sequence and offset of each length, in order, with at most ``open_sequences`` open at once."""
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_set = held = opened = 0
    for length in lengths:
        fits = free_set >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = by_free[free].pop()
            held -= 1
            if not by_free[free]:
                free_set ^= 1 << free
        else:
            if held == open_sequences:
                fullest = (free_set & -free_set).bit_length() - 1
                by_free[fullest].pop()
                held -= 1
                if not by_free[fullest]:
                    free_set ^= 1 << fullest
            free, sequence = capacity, opened
            opened += 1
        yield sequence, capacity - free
        if rest := free - length:
            by_free[rest].append(sequence)
            free_set |= 1 << rest
            held += 1


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``; keeps all columns.

    Pieces are dealt by hash into groups of about ``pieces_per_group``, each
    packed by one task, long pieces first. A group leaves about one sequence
    partly empty as long as ``open_sequences`` covers it. The same pieces always
    get the same places, so a task that runs again gives the same rows. Columns
    that are already called ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    names = pieces.columns
    dealt = pieces.withColumn("_order", F.xxhash64(*names)).withColumn("_group", F.pmod("_order", F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("_order", "ascending")])
        group = table.column("_group")[0].as_py() if table.num_rows else 0
        placed = list(best_fit(table.column("length").to_pylist(), capacity, open_sequences))
        return (table.select(names)
                .append_column("sequence_id", pa.array([(group << 32) + s for s, _ in placed], pa.int64()))
                .append_column("offset", pa.array([o for _, o in placed], pa.int64())))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return dealt.groupBy("_group").applyInArrow(pack, f"{fields}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                     vocabulary: str | None = None) -> DataFrame:
    """The training sequences themselves, one row each.

    Reads ``doc_id`` and ``text``. Returns ``sequence_id, length, ids, pieces``:
    ``ids`` are the token ids of all pieces one after the other, and ``pieces`` says
    for each its ``offset`` in the sequence, ``doc_id``, ``piece``, ``start`` and
    ``length``.
    """
    # The number tells pieces apart even where rows repeat or have no doc_id.
    pieces = materialize(token_pieces(docs, capacity, end_id, vocabulary).withColumn("number", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.select("number", "length"), capacity).drop("length")
    held = F.array_sort(F.collect_list(F.struct("offset", "number", "doc_id", "piece", "start", "length", "ids")))
    sequences = pieces.join(places, "number").groupBy("sequence_id").agg(held.alias("held"))
    place = F.transform("held", lambda p: F.struct(p["offset"].alias("offset"), p["doc_id"].alias("doc_id"), p["piece"].alias("piece"),
                                                   p["start"].alias("start"), p["length"].alias("length")))
    joined = sequences.select("sequence_id", place.alias("pieces"), F.col("held.ids").alias("parts"))

    def join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(parts), "<i4") for parts in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32())), batch.column(1)],
                ["sequence_id", "length", "ids", "pieces"])

    return joined.mapInArrow(join_ids, f"sequence_id long, length long, ids array<int>, pieces {dict(joined.dtypes)['pieces']}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    Carries a checksum of each piece's ids instead of the ids.
    """
    pieces = token_pieces(load(spark, folder, "documents"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
