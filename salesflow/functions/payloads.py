"""Decoding change records: bytes to text, JSON row images to typed columns.

Parsing is permissive: a record that is not valid UTF-8, not a JSON object,
or has a field of the wrong type yields NULL for every field rather than an
error.  Spark keeps partially parsed fields by default, so a corrupt-record
column is parsed alongside and any failure nulls the whole image.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def decode_value(col: Column | str) -> Column:
    """Record bytes as UTF-8 text (NULL for tombstones)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True for valid UTF-8 that is one object in braces, white space around it
    allowed.

    Spark's JSON functions ignore text after the first value.  Such text can only
    follow if the first closing brace is not the last character; the text is then
    read as an element of a list, which must have one element, and one more with
    another behind it.
    """
    flat = text.rlike(r"^[ \t\r\n]*\{[^}]*\}[ \t\r\n]*$")
    braces = text.rlike(r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$")
    alone = F.coalesce(
        (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2), F.lit(False))
    return F.is_valid_utf8(text) & (flat | (braces & alone))


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])


def parse_image(text: Column, schema: StructType) -> Column:
    """Parse JSON row images into a struct of ``schema``.

    The struct is NULL when the text is NULL, not valid UTF-8, not a JSON
    object or does not match ``schema``; otherwise every field is typed and a
    missing field is NULL.
    """
    # Naming the corrupt-record column as an option also keeps the optimizer
    # from splitting the parse into one pruned parse per field, which would
    # hide a failing field from the corrupt-record check.
    parsed = F.from_json(text, _with_corrupt(schema), {"columnNameOfCorruptRecord": CORRUPT})
    ok = is_json_object(text) & parsed.isNotNull() & parsed.getField(CORRUPT).isNull()
    return F.when(ok, F.struct(*[parsed.getField(f.name).alias(f.name) for f in schema.fields]))
