"""WARC archives of web pages, from one gzip stream to one member per record.

Pages are first written as a crawler's plain gzip files: Spark's text writer
streams the records of each partition into one compressed file.  Such a file can
only be read from its start.  The normaliser inflates each file once, block by
block, writes every record as a gzip member of its own, and lists where each
member begins in an index beside the archive, so that any record can be fetched
alone.  Of pages with equal payloads the one with the smallest id carries the
payload, the others are revisit records that refer to it.

Files are reached through ``pyarrow.fs``, so the archives can lie on any shared
storage that it knows.  A task writes under a name of its own and returns it;
what a lost task leaves behind is never read.

Null html counts as an empty payload, a null page_id as no id (such pages are all
written in full).  An empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.session import new_run_dir

END = "\r\n\r\n"
AT_ONCE = 1 << 20
LEVEL = 6
GZIP = 31                 # zlib's window bits for a gzip frame
INDEX = "archive string, offset long, size long, record_id string"
LENGTH = re.compile(rb"(?mi)^Content-Length:\s*(\d+)\s*$")


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


def record_id(page_id: Column | str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def records(pages: DataFrame) -> DataFrame:
    """One WARC record per page as a string, without the blank lines that end it."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                         html.alias("html"), F.sha1(html).alias("sha1"))
    # Copies find their first page by ids and hashes alone.  Whole pages move by their
    # own id, so the copies of a common page do not meet in one task.
    ids = pages.where("page_id is not null").select("page_id", "sha1")
    first = ids.groupBy("sha1").agg(F.min("page_id").alias("first_id"),
                                    F.max("page_id").alias("last_id")).where("first_id < last_id")
    again = (ids.join(first.drop("last_id"), "sha1").where("page_id > first_id").distinct())
    revisit = F.col("first_id").isNotNull()
    name = F.coalesce(record_id("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length("html"), F.lit(END))
    block = F.when(revisit, head).otherwise(F.concat(head, "html"))
    digest = F.arrow_udf(lambda c: pa.array([base64.b32encode(bytes.fromhex(x)).decode()
                                             for x in c.to_pylist()]), "string")
    profile = ("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
               "identical-payload-digest\r\nWARC-Refers-To: ")
    line = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name,
        # A URI holds no white space or control characters.
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:"), digest("sha1"),
        F.when(revisit, F.concat(F.lit(profile), record_id("first_id"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit(END), block)
    return pages.join(again, ["page_id", "sha1"], "left").select(line.alias("value"))


def write_streams(pages: DataFrame, folder: str) -> None:
    """Write the records of each partition as one gzip stream."""
    records(pages).write.option("compression", "gzip").option("lineSep", END).text(folder)


def inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The records of a gzip stream, holding little more than one at a time."""
    inflate, data = zlib.decompressobj(GZIP), bytearray()
    while True:
        head = data.find(END.encode())
        size = LENGTH.search(data, 0, head + 2) if head >= 0 else None
        need = head + 2 * len(END) + int(size[1]) if size else None
        if need is not None and len(data) >= need:
            yield bytes(data[:need])
            del data[:need]
            continue
        if inflate.eof:
            rest = inflate.unused_data
            inflate = zlib.decompressobj(GZIP)
        else:
            rest = inflate.unconsumed_tail
        rest = rest or stream.read(AT_ONCE)
        if not rest:
            if data:
                raise ValueError("the archive ends within a record")
            return
        data += inflate.decompress(rest, 4 * AT_ONCE)


def normalise(spark, streams: str, folder: str) -> DataFrame:
    """Rewrite every ``*.gz`` file below ``streams`` into ``folder``, one member
    per record, with an index file beside it; returns the index."""
    target, root = located(folder)
    target.create_dir(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = located(path)
                out, base = located(folder)
                name = f"{uuid.uuid4().hex}.warc.gz"
                rows, offset = [], 0
                with store.open_input_stream(at, compression=None) as source, \
                        out.open_output_stream(f"{base}/{name}", compression=None) as archive:
                    for record in inflated(source):
                        pack = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = pack.compress(record) + pack.flush()
                        archive.write(member)
                        rows.append((name, offset, len(member), header(record, b"WARC-Record-ID")))
                        offset += len(member)
                with out.open_output_stream(f"{base}/{name}.idx", compression=None) as index:
                    index.write("".join(f"{o} {s} {i}\n" for _, o, s, i in rows).encode())
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*rows, strict=True)],
                        ["archive", "offset", "size", "record_id"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(streams)
             .select("path"))
    return files.repartition(max(1, files.count())).mapInArrow(run, INDEX)


def header(record: bytes, name: bytes) -> str | None:
    found = re.search(rb"(?mi)^" + name + rb":[ \t]*([^\r\n]*)", record[:record.find(END.encode())])
    return found[1].decode() if found else None


def page_of(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name.startswith("<urn:page:") else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch every record of an index by its offset: ``(page_id, url,
    record_type, refers_to, payload_bytes, payload_digest, html)``, the payload
    null for revisits.  A payload that does not match its digest is an error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = located(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for at in batch.to_pylist():
                if at["archive"] != name:
                    name, archive = at["archive"], store.open_input_file(f"{base}/{at['archive']}")
                archive.seek(at["offset"])
                record = zlib.decompress(archive.read(at["size"]), GZIP)
                block = record[record.find(END.encode()) + len(END):-len(END)]
                head = block.find(END.encode())
                digest, kind = header(record, b"WARC-Payload-Digest")[5:], header(record,
                                                                                b"WARC-Type")
                payload = block[head + len(END):] if kind == "response" else None
                if payload is not None and digest != base64.b32encode(
                        hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"damaged payload in {name} at {at['offset']}")
                rows.append((page_of(at["record_id"]), header(record, b"WARC-Target-URI"), kind,
                             page_of(header(record, b"WARC-Refers-To")),
                             int(LENGTH.search(block, 0, head + 2)[1]), digest, payload))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kinds, strict=True)],
                schema=kinds)

    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("html", pa.binary())])
    return index.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, "
                                 "payload_bytes long, payload_digest string, html binary")


def archive_pages(pages: DataFrame) -> tuple[DataFrame, str]:
    """Write, normalise and index the pages below the shared folder; returns the
    index and the folder that holds the archives."""
    folder = new_run_dir(pages.sparkSession, "warc")
    write_streams(pages, f"{folder}/streams")
    index = normalise(pages.sparkSession, f"{folder}/streams", f"{folder}/archives")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index"), f"{folder}/archives"
