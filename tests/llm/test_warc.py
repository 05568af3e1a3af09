"""Archives: a full round trip, members that stand alone, revisit records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter

from pyarrow import fs

from salesflow.llm.warc import END, archive_pages, inflated, read_records

PAGES = [(1, "http://a/ b\r\nX: y", "<p>one</p>"), (2, "http://b", "é" * 5_000), (3, None, None),
         (4, "http://c", ""), (9, "http://d", "<p>one</p>"), (5, "http://e", "<p>one</p>"),
         (6, "u", f"tail{END}Content-Length: 3{END}"), (None, "u", "<p>one</p>"), (9, "u", "<p>one</p>")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES],
                                  "page_id long, url string, html string, sha1 string").repartition(3)
    index, folder = archive_pages(pages)
    first = {}
    for i, _, html in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    expected = Counter()
    for i, _, html in PAGES:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = i is not None and i != first[html or ""]
        expected[i, len(data), digest, "revisit" if again else "response",
                 first[html or ""] if again else None, None if again else data] += 1
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                   None if r.html is None else bytes(r.html))
                  for r in read_records(index, folder).collect())
    assert got == expected
    store, base = fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1)
                                         if not folder.startswith("file:///") else folder)
    for r in index.collect():
        with store.open_input_file(f"{base}/{r.archive}") as f:
            f.seek(r.offset)
            assert gzip.decompress(f.read(r.size)).startswith(b"WARC/1.1\r\n")


def test_streams_are_inflated_in_blocks():
    records = [f"WARC/1.1\r\nContent-Length: {n}{END}{'x' * n}{END}".encode()
               for n in (0, 5, 3_000_000, 1)]
    stream = gzip.compress(b"".join(records[:2])) + gzip.compress(b"".join(records[2:]))
    assert list(inflated(io.BytesIO(stream))) == records


def test_no_pages(spark):
    index, folder = archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))
    assert read_records(index, folder).count() == 0
