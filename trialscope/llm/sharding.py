"""Training shards in random order, by an external shuffle in two passes.

The first pass scatters rows over buckets that fit in memory, by a seeded hash of their id. The
second takes one bucket at a time, puts its rows in the order of a Fisher-Yates shuffle and
writes them. Buckets follow each other in one overall order, which is cut into shards of equal
numbers of rows. Everything runs on DataFrame functions, and texts are shuffled once. The order
depends on ids and seed alone, so a task that runs again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.session import materialize
from trialscope.sources.incremental import run_folder
from trialscope.sources.tables import load

BUCKET_BYTES = 64 << 20  # text of a bucket; a task needs about five times as much memory


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with a ``shard`` from 0 and a ``slot`` for each row, in random order.

    Reads ``doc_id`` and ``text``; a column ``shard`` or ``slot`` is replaced. Shards differ by
    one row at most, and slots count from 0 without gaps. Rows come in the order of their slots.
    Null texts and ids are dealt like others. Rows that repeat an id are told apart by their
    place in the table, so their order may differ between runs.
    """
    rows = docs.drop("shard", "slot").select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("copy"), F.struct("*").alias("row"))
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        rows = materialize(rows.withColumn("copy", F.monotonically_increasing_id()))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + 1
    count, total = rows.agg(F.count("*"), F.sum(size)).first()
    buckets = -(-(total or 1) // bucket_bytes)
    mixed = F.xxhash64(F.lit(seed), "id", "copy")
    rows = rows.select("*", mixed.alias("mixed"), F.pmod(mixed, F.lit(buckets)).cast("int").alias("bucket"))
    earlier = F.sum("held").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("bucket").agg(F.count("*").alias("held")).select("bucket", F.coalesce(earlier, F.lit(0)).alias("start"))
    held = (rows.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "mixed", "id", "copy")
            .groupBy("bucket").agg(F.collect_list("row").alias("held")))
    # Broadcast, so that the buckets stay where they are: two numbers for each ``bucket_bytes`` of text.
    dealt = (held.join(F.broadcast(starts), "bucket")
             .select("start", F.posexplode(F.shuffle("held", F.lit(seed))).alias("place", "row"))
             .withColumn("rank", F.col("start") + F.col("place")))
    whole = lambda number, by: F.call_function("div", number, by)
    return (dealt.withColumn("shard", whole(shards * (F.col("rank") + 1) - 1, F.lit(count)).cast("int"))
            .select("row.*", "shard", (F.col("rank") - whole(F.col("shard") * F.lit(count), F.lit(shards).cast("long"))).alias("slot")))


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``shuffled_shards`` into ``folder``, a folder of Parquet files for each shard, and return them as written."""
    dealt = shuffled_shards(docs, shards, seed, bucket_bytes)
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(dealt.schema).parquet(folder)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal numbers of rows, written under the shared checkpoint folder: sizes, digests and places."""
    written = write_shards(load(spark, folder, "documents"), run_folder(spark, "shards"), 8)
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
