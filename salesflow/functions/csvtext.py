"""Splitting uploaded CSV text into records.

A record ends at a line break outside quoted fields; quoted fields may hold
commas and line breaks; CRLF and LF endings are both accepted.  Empty lines
are not records.  Each record keeps its raw text (without the line ending) and
its fields, unquoted, or null where they cannot be read.  Files are read one
after the other and their records leave in batches, so a task holds few records
at a time, however many files it has; typing and validation happen afterwards in
Spark.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Fields up to a line break.  A quote opens a field only at its start and only
#: if it is closed; any other quote is a character like the rest.
FIELD = r'(?:"(?:[^"]|"")*+"[^,\n]*+|[^,\n]*+)'
RECORD = re.compile(f"{FIELD}(?:,{FIELD})*+")

BATCH_RECORDS = 5_000


def iter_records(text: str | None) -> Iterator[dict]:
    """Records of one CSV body; ``record_no`` 0 is the header line."""
    number = 0
    csv.field_size_limit(max(csv.field_size_limit(), len(text or "")))
    for record in RECORD.finditer(text or ""):
        raw = record[0].removesuffix("\r")
        if raw:
            try:
                fields = next(csv.reader([raw]), [])
            except csv.Error:
                fields = None  # such as a bare carriage return
            yield {"record_no": number, "raw_text": raw, "fields": fields}
            number += 1


def split_records(text: str | None) -> list[dict]:
    return list(iter_records(text))


def record_batches(files: Iterable[pa.RecordBatch], schema: pa.Schema,
                   limit: int = BATCH_RECORDS) -> Iterator[pa.RecordBatch]:
    """The data records of CSV files (column ``body``), at most ``limit`` at a time.

    A record has its file's ``header``, names trimmed, its own ``record_no``,
    ``raw_text`` and ``fields``, and those of its file's columns that ``schema`` names."""
    for batch in files:
        places, found = [], []

        def taken() -> pa.RecordBatch:
            at = pa.array(places, pa.int64())
            return pa.RecordBatch.from_arrays(
                [batch.column(f.name).take(at) if f.name in batch.schema.names
                 else pa.array([r[f.name] for r in found], f.type) for f in schema], schema.names)

        for place, body in enumerate(batch.column("body")):
            records = iter_records(body.as_py())
            names = next(records, {"fields": None})["fields"]
            header = None if names is None else [name.strip(" ") for name in names]
            for record in records:
                places.append(place)
                found.append(record | {"header": header})
                if len(found) == limit:
                    yield taken()
                    places, found = [], []
        if found:
            yield taken()
