"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by fast Hadamard rotations, and a hash is the axis nearest to
the turned vector. Two or more hashes make a bucket, the more vectors the more
hashes, so that buckets stay small. Each vector also enters the buckets of its
second-nearest axes. All pairs of a bucket are compared where they
lie, each pair in the first bucket that holds both, so a task returns counts and
one link to a root for each vector and never the pairs. Large buckets are split
into blocks that meet two by two; equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.vectors import comparable, matrix
from trialscope.operators.graph import connected_components
from trialscope.session import materialize
from trialscope.sources.tables import load

COSINE = 0.93
MISSED = 1e-5         # share of pairs at the cosine wanted that may share no bucket
FEW_VECTORS = 200_000  # vectors of one label up to which two hashes make a bucket; 50 times as many take one more
BLOCK = 512
PAIRS_AT_ONCE = 200_000
ROUGH = 1e-3     # error allowed for in single precision


def _turned(x: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, with zeros up to a power of two."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    signs = np.random.default_rng([seed, size]).choice([-1.0, 1.0], (3, size))
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for sign in signs:
        x = x * sign
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), size)
            half *= 2
    return x


def _axes(x: np.ndarray, seed: int) -> np.ndarray:
    """The two axes nearest to each vector, sign included."""
    turned = _turned(x, seed)
    nearest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
    return 2 * nearest + (np.take_along_axis(turned, nearest, 1) < 0)


def bucket_codes(x: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """For each vector the buckets it enters in each table, as a row of ``tables * 2 ** rotations`` numbers."""
    codes = []
    for table in range(tables):
        axes = [_axes(x, table * rotations + rotation) for rotation in range(rotations)]
        for chosen in product((0, 1), repeat=rotations):
            code = np.zeros(len(x), np.int64)
            for near, k in zip(axes, chosen, strict=True):
                code = (code * 1_000_003 + near[:, k]) % (2**31 - 1)
            codes.append(code.astype(np.int32))
    return np.stack(codes, 1)


def _axis_shared(size: int, cosine: float, pairs: int = 4000) -> float:
    """How often two vectors at ``cosine`` have one of their two nearest axes in common, tried on random pairs."""
    one, other = np.random.default_rng(size).normal(size=(2, pairs, size))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= np.einsum("ij,ij->i", one, other)[:, None] * one
    other /= np.maximum(np.linalg.norm(other, axis=1), 1e-12)[:, None]
    near = cosine * one + np.sqrt(max(0.0, 1 - cosine * cosine)) * other
    return float((_axes(one, 0)[:, :, None] == _axes(near, 0)[:, None, :]).any((1, 2)).mean())


def hash_plan(size: int, vectors: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """Number of tables, and of rotations that make a bucket, for so many vectors of one label and size."""
    rotations = 2 + max(0, ceil(log(max(vectors, 1) / FEW_VECTORS, 50)))
    apart = max(1 - _axis_shared(size, cosine) ** rotations, 1e-9)
    return max(1, ceil(log(missed) / log(apart))), rotations


def _hashed(classes: DataFrame, tables: int, rotations: int) -> DataFrame:
    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                codes = bucket_codes(matrix(part.column("embedding"), int(size)), tables, rotations)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes), pa.list_(pa.int32()))], [*part.schema.names, "codes"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    return classes.mapInArrow(enter, f"{kinds}, codes array<int>")


def _compared(entries: DataFrame, cosine: float, probes: int) -> DataFrame:
    """Links of each class within one bucket or pair of blocks; rows of a group must follow each other."""
    group_columns = ["label", "size", "slot", "code", "low", "high"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            keys = np.stack([table.column(c).to_numpy() for c in group_columns], 1)
            last = np.flatnonzero((keys != keys[-1]).any(1))
            cut = int(last[-1]) + 1 if len(last) else 0
            rest = table.slice(cut)
            yield from _linked(table.slice(0, cut), keys[:cut], cosine, probes)
        if rest is not None:
            yield from _linked(rest, np.stack([rest.column(c).to_numpy() for c in group_columns], 1), cosine, probes)

    return (entries.repartition(*group_columns).sortWithinPartitions(*group_columns)
            .mapInArrow(compare, "vec long, links long, root long"))


def _linked(table: pa.Table, keys: np.ndarray, cosine: float, probes: int) -> Iterator[pa.RecordBatch]:
    if len(keys) < 2:
        return
    group = np.concatenate(([0], np.cumsum((keys[1:] != keys[:-1]).any(1))))
    table = table.combine_chunks()
    vec, copies, block = (table.column(c).to_numpy() for c in ("vec", "copies", "block"))
    codes = np.stack(table.column("codes").to_numpy()).astype(np.int64).reshape(len(vec), -1, probes)
    slot, code, crossing = keys[:, 2], keys[:, 3], keys[:, 4] != keys[:, 5]
    embeddings = table.column("embedding").combine_chunks()
    values = embeddings.flatten().to_numpy(zero_copy_only=False)
    starts = embeddings.offsets.to_numpy()[:-1] - embeddings.offsets[0].as_py()
    sizes = keys[:, 1]
    lengths = np.sqrt(np.add.reduceat(values.astype(np.float64) ** 2, starts))
    units = (values / np.repeat(lengths, sizes)).astype(np.float32)
    links, found = np.zeros(len(vec), np.int64), []
    shift = 1
    while len(first := np.flatnonzero(group[shift:] == group[:-shift])):
        for at in range(0, len(first), PAIRS_AT_ONCE):
            i = first[at:at + PAIRS_AT_ONCE]
            j = i + shift
            i, j = (k[~crossing[i] | (block[i] != block[j])] for k in (i, j))
            for size in np.unique(sizes[i]):
                a, b = (k[sizes[i] == size] for k in (i, j))
                # Most pairs are far apart, which single precision is enough to tell.
                x, y = (units[starts[k][:, None] + np.arange(size)] for k in (a, b))
                likely = np.einsum("ij,ij->i", x, y) >= cosine - ROUGH
                a, b = a[likely], b[likely]
                x, y = (values[starts[k][:, None] + np.arange(size)].astype(np.float64) for k in (a, b))
                near = (np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))) >= cosine
                a, b = a[near], b[near]
                shared = (codes[a][:, :, :, None] == codes[b][:, :, None, :]).any(3)
                table_of = shared.any(2).argmax(1)
                in_table = np.take_along_axis(shared, table_of[:, None, None], 1)[:, 0]
                smallest = np.where(in_table, codes[a, table_of], np.iinfo(np.int64).max).min(1)
                here = (table_of == slot[a]) & (smallest == code[a])
                a, b = a[here], b[here]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                found.append((a, b))
        shift += 1
    if not found:
        return
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    root = vec.copy()
    while True:  # the smallest vector that links lead to within this table
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if np.array_equal(before, root):
            break
    linked = links > 0
    yield pa.RecordBatch.from_arrays([pa.array(vec[linked]), pa.array(links[linked]), pa.array(root[linked])], ["vec", "links", "root"])


def embedding_duplicates(vectors: DataFrame, cosine: float = COSINE, missed: float = MISSED, block: int = BLOCK) -> DataFrame:
    """Links and component of each vector among those with its label.

    Reads ``vec_id`` (an integer), ``embedding`` and ``label`` (an integer). Vectors of one label and
    size are linked at a cosine of ``cosine`` or more; of pairs just at it, a share of
    about ``missed`` is not found, and less above it. Returns ``vec_id, n_links,
    component_id, kept`` for each row: the number of other vectors linked with it,
    the smallest ``vec_id`` that links lead to, and whether that is its own.
    Vectors without a label, and null, zero or non-finite ones, have no links.
    Rows without ``vec_id`` are left out.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long").alias("label"))
    able = F.col("label").isNotNull() & comparable(F.col("embedding"))
    classes = materialize(rows.filter(able).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"))
                          .select("vec", "copies", "label", F.size("embedding").cast("long").alias("size"), "embedding"))
    most = classes.groupBy("label", "size").count().agg(F.max("size"), F.max("count")).first()
    tables, rotations = hash_plan(most[0] or 1, most[1] or 0, cosine, missed)
    probes = 2 ** rotations
    hashed = materialize(_hashed(classes, tables, rotations))
    place = F.posexplode("codes").alias("place", "code")
    entered = hashed.select("label", "size", place).withColumn("slot", F.floor(F.col("place") / probes))
    large = (entered.groupBy("label", "size", "slot", "code").agg(F.ceil(F.count("*") / block).alias("blocks"))
             .filter(F.col("blocks") > 1))
    entries = (hashed.select("*", place).withColumn("slot", F.floor(F.col("place") / probes)).drop("place")
               .join(large, ["label", "size", "slot", "code"], "left")
               .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .withColumn("block", F.pmod(F.xxhash64("vec"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = materialize(_compared(entries, cosine, probes))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec").alias("node")), found.select(F.col("vec").alias("src"), F.col("root").alias("dst")))
    known = (classes.join(links.withColumnRenamed("vec", "of"), F.col("vec") == F.col("of"), "left").join(groups, F.col("vec") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (rows.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of equal label."""
    return embedding_duplicates(load(spark, folder, "embeddings"))
