"""Web pages as sharded WARC archives, written so that a rerun gives the same files.

Pages are ordered by id and cut into shards of similar size at ids that depend on
the data alone. One task writes a shard, a new file whenever the last has reached
its compressed size, under a temporary name that no other attempt uses. Files get
their names only after all shards are written, and the manifest, written last,
lists those that count: readers go by it, so the leftovers of lost executors are
never read. Pages with equal payloads are stored once; the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.session import materialize
from trialscope.sources.incremental import run_folder
from trialscope.sources.tables import load

SHARD_BYTES = 64 << 20       # payload of a shard before compression
FILE_BYTES = 1 << 30         # compressed size at which a file is closed
REVISIT_BYTES = 1000         # shorter payloads are stored again
DATE = "2000-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "name string, shard int, part int, records long, bytes long"


def _base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def warc_record(page_id: int, repeat: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzip member with a response record, or a revisit record without payload."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    uri = "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "") or f"urn:page:{page_id}"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id}{f':{repeat}' if repeat else ''}>", "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": _base32(hashlib.sha1(payload).digest()), "WARC-Block-Digest": _base32(hashlib.sha1(block).digest())}
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(_headers("WARC/1.1", fields) + block + b"\r\n\r\n") + pack.flush()


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {k.decode(): v.strip().decode() for k, _, v in (line.partition(b":") for line in lines)}


def read_record(record: bytes) -> dict:
    """The page of one record. Raises ``ValueError`` if its digests or lengths don't hold."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head.split(b"\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(_fields(http.split(b"\r\n")[1:])["Content-Length"])
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"]
    if (rest[len(block):] != b"\r\n\r\n" or _base32(hashlib.sha1(block).digest()) != fields["WARC-Block-Digest"]
            or not revisit and (len(payload) != length or _base32(hashlib.sha1(payload).digest()) != digest)):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda field: int(fields[field].split(":")[2].rstrip(">"))
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": None if revisit else payload, "payload_bytes": length,
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "refers_to": page("WARC-Refers-To") if revisit else None}


def _shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first id of each shard. A shard ends once the pages up to its end, in the order of ids, reach a multiple of ``shard_bytes``.

    Sizes are added up within ranges of ids, and then over the ranges, so no task sees
    all pages. How the ranges are cut makes no difference to the sums.
    """
    ranges = materialize(pages.groupBy("page_id").agg(F.sum("size").alias("size")).repartitionByRange("page_id")
                         .withColumn("range", F.spark_partition_id()))
    earlier = F.sum("held").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    before = ranges.groupBy("range").agg(F.sum("size").alias("held")).select("range", F.coalesce(earlier, F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("size").over(Window.partitionBy("range").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shard = F.floor((F.col("before") + F.col("within")) / shard_bytes)
    starts = ranges.withColumn("within", within).join(before, "range").groupBy(shard.alias("shard")).agg(F.min("page_id").alias("first"))
    # One number for each ``shard_bytes`` of pages.
    return np.array([row.first for row in starts.select("first").orderBy("first").toLocalIterator()], np.int64)


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                  revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write one record for each page into ``folder`` and return the manifest.

    Reads ``page_id`` (an integer), ``url`` and ``html``. Of pages with equal
    payloads of at least ``revisit_bytes``, the one with the largest ``page_id`` is
    stored and the others revisit it. A null page has an empty payload, a null url
    is written as the page's id. Rows that repeat a ``page_id`` are records of
    their own; rows without one are left out. ``folder`` must be new, and every
    machine must reach it.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"), F.sha1(F.encode(html, "utf-8")).alias("digest"), "url", html.alias("html"))
    sized = pages.select("page_id", "digest", F.octet_length("html").alias("size"))
    starts = _shard_starts(sized, shard_bytes)

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.to_numpy(), "right") - 1, pa.int32())

    long_pages = sized.filter(F.col("size") >= revisit_bytes).select("page_id", "digest")
    stored = (long_pages.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
              .filter(F.col("first") < F.col("refers_to")).drop("first"))
    revisits = long_pages.join(stored, "digest").filter(F.col("page_id") < F.col("refers_to")).distinct()
    # A page's revisit note sorts before the page, so payloads are shuffled once and joined with nothing.
    noted = (pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
             .withColumn("shard", shard_of("page_id")))
    order = ["shard", "page_id", "digest", F.col("refers_to").asc_nulls_last(), "url"]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        out, written, last, repeat, note = None, [], None, 0, (None, None, None)
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                key = (row["page_id"], row["digest"])
                if row["refers_to"] is not None:
                    note = (*key, row["refers_to"])
                    continue
                repeat, last = (repeat + 1 if last == row["page_id"] else 0), row["page_id"]
                new_shard = not written or written[-1]["shard"] != row["shard"]
                if new_shard or written[-1]["bytes"] >= file_bytes:
                    if out:
                        out.close()
                    part = 0 if new_shard else written[-1]["part"] + 1
                    name = f"pages-{row['shard']:06d}-{part:04d}.warc.gz"
                    written.append({"pending": f"{name}.{uuid.uuid4().hex}", "name": name, "shard": row["shard"], "part": part, "records": 0, "bytes": 0})
                    out = files.open_output_stream(posixpath.join(root, "pending", written[-1]["pending"]), compression=None)
                record = warc_record(row["page_id"], repeat, row["url"], row["html"].encode(), note[2] if note[:2] == key else None)
                out.write(record)
                written[-1]["records"] += 1
                written[-1]["bytes"] += len(record)
        if out:
            out.close()
            yield from pa.Table.from_pylist(written, _arrow("pending")).to_batches()

    def name_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for pending, name in zip(batch.column("pending").to_pylist(), batch.column("name").to_pylist(), strict=True):
                source = posixpath.join(root, "pending", pending)
                if files.get_file_info(source).type == fs.FileType.File:  # else an earlier attempt has named it
                    files.move(source, posixpath.join(root, name))
            yield batch.select(["name", "shard", "part", "records", "bytes"])

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(posixpath.join(root, "pending"), recursive=True)
    pending = materialize(noted.repartitionById(max(1, len(starts)), "shard").sortWithinPartitions(*order).mapInArrow(write, f"pending string, {_MANIFEST}"))
    manifest = f"{folder}/manifest"
    pending.mapInArrow(name_files, _MANIFEST).write.parquet(manifest)
    files.delete_dir(posixpath.join(root, "pending"))
    return pages.sparkSession.read.schema(_MANIFEST).parquet(manifest)


def _arrow(*first: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    return pa.schema([*((name, pa.string()) for name in first), *((n, kinds[k]) for n, k in (f.split() for f in _MANIFEST.split(", ")))])


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of an archive, every record checked against its digests.

    Returns ``page_id, url, record_type, payload, payload_bytes, payload_digest,
    refers_to``; revisits have no payload of their own, the others no ``refers_to``.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                pages, held = [], 0
                for record in _members(files, posixpath.join(root, name)):
                    pages.append(read_record(record))
                    held += len(record)
                    if held > 16_000_000:
                        yield from pa.Table.from_pylist(pages, _PAGE).to_batches()
                        pages, held = [], 0
                yield from pa.Table.from_pylist(pages, _PAGE).to_batches()

    names = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("name")
    # Numbered, so that each file gets a task of its own.
    numbered = names.withColumn("number", F.row_number().over(Window.orderBy("name")) - 1)
    return (numbered.repartitionById(max(1, names.count()), "number")
            .mapInArrow(read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"))


def _members(files: fs.FileSystem, path: str) -> Iterator[bytes]:
    """The records of one file; each is a gzip member of its own."""
    with files.open_input_stream(path, compression=None) as stream:
        member, parts = zlib.decompressobj(31), []
        while data := stream.read(1 << 20):
            while data:
                parts.append(member.decompress(data))
                data = member.unused_data
                if member.eof:
                    yield b"".join(parts)
                    member, parts = zlib.decompressobj(31), []
        if parts:
            raise ValueError(f"{path} ends within a record")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and read them back."""
    archive = run_folder(spark, "archive")
    write_archive(load(spark, folder, "pages"), archive)
    return read_archive(spark, archive).drop("payload", "url")
