"""Personal data in texts: patterns first, then what stands in the same contexts.

Addresses, card and phone numbers that match their format are the seeds.  The
words around them are lexical patterns.  A bipartite graph joins each pattern to
the identifier-like strings (with a digit, an @, or a dot within) that it was seen with, and
Spark scores both sides in turn: a pattern is as trustworthy as the strings it
holds, a string as likely an identifier as its patterns say.  Strings of no known
format that stand in trusted patterns are reported as well, so that a misspelt
address or a number with a missing digit is found where identifiers are expected.

A pattern needs several different seeds of one kind and a high score, and seeds
are never dropped.  Scores are sums per pattern or string, so frequent ones are
reduced before each shuffle.

Null texts count as empty.  Every row of the input gives one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from salesflow.llm.common import slabs, texts_of
from salesflow.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Starting only where no digit stands before changes no match: a longer number
# that fails also fails from its second digit on.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What makes a string look like an identifier: a digit, an @ or a word for it in
#: brackets, or a dot within a name.
TELLING = re.compile(r"(?:[0-9@]|[\[({]\s?[Aa][Tt]\s?[\])}]|(?<=\w)\.(?=[A-Za-z]{2}))\S*")
WORD = re.compile(r"[^\W\d_]+")
AROUND = 60            # characters searched for the words around an identifier
ROUNDS = 3
LEAST_SEEDS = 5        # different seeds that a pattern needs
TRUSTED = 0.8

SPANS = "array<struct<kind: int, start: int, end: int>>"
MENTIONS = ("array<struct<kind: int, start: int, end: int, string: long, "
            "patterns: array<string>>>")


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4")
               for i, d in enumerate(reversed(digits))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """All strings of a known format as (kind, start, end), by kind, then start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                     for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: the two words before it, and the
    words on both sides."""
    left = WORD.findall(text[max(0, start - AROUND):start].lower())[-2:]
    right = WORD.findall(text[end:end + AROUND].lower())[:1]
    found = [" ".join(left) + " _"] if len(left) == 2 else []
    return [*found, f"{left[-1]} _ {right[0]}"] if left and right else found


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[tuple]:
    """Seeds and other identifier-like strings (by hash) with their patterns."""
    spans = [*base]
    taken, at = sorted((start, end) for _, start, end in base), 0
    for m in TELLING.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            spans.append((None, start, start + len(text[start:end].rstrip(".,;:!?)\"'"))))
    return [(kind, start, end, xxh64_intdigest(text[start:end].encode("utf-8", "surrogatepass")) >> 1,
             contexts(text, start, end)) for kind, start, end in spans]


def scan(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, n_chars, base, mentions)`` for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            texts = texts_of(batch)
            base = [identifiers(t) for t in texts]
            named = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in b] for b in base]
            more = [[dict(zip(("kind", "start", "end", "string", "patterns"), s, strict=True))
                     for s in mentions(t, b)] for t, b in zip(texts, base, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"),
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(named, kinds.field("base").type),
                 pa.array(more, kinds.field("mentions").type)], kinds.names)

    schema = (f"row {docs.schema['row'].dataType.simpleString()}, doc_id long, n_chars long, "
              f"base {SPANS}, mentions {MENTIONS}")
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    return docs.select("row", F.col("doc_id").cast("long"),
                       F.col("text").cast("string")).mapInArrow(run, schema)


def trusted_patterns(edges: DataFrame, least_seeds: int = LEAST_SEEDS, trusted: float = TRUSTED,
                     rounds: int = ROUNDS) -> DataFrame:
    """Score the graph of ``(pattern, string, kind)``, kind null for strings of
    no known format, and return the trusted ``(pattern, kind)`` pairs."""
    edges = edges.distinct().checkpoint(eager=True)
    seeds = edges.where("kind is not null").groupBy("pattern", "kind").agg(
        F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= least_seeds)
    strings = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("strings"))
    counted = seeds.join(strings, "pattern").checkpoint(eager=True)
    believed = counted.withColumn("trust", F.col("seeds") / F.col("strings"))
    unknown = edges.where("kind is null").select("pattern", "string").join(
        counted.select("pattern").distinct(), "pattern").checkpoint(eager=True)
    for _ in range(rounds - 1):
        # A string counts for a kind as far as its patterns' mean trust goes.
        scores = (unknown.join(believed, "pattern").groupBy("string", "kind")
                  .agg(F.avg("trust").alias("score")))
        gained = (unknown.join(scores.where(F.col("score") >= 0.5), "string")
                  .groupBy("pattern", "kind").agg(F.sum("score").alias("gained")))
        believed = (counted.join(gained, ["pattern", "kind"], "left")
                    .withColumn("trust", (F.col("seeds") + F.coalesce("gained", F.lit(0.0)))
                                / F.col("strings")).drop("gained").checkpoint(eager=True))
    return believed.where(F.col("trust") >= trusted).select("pattern", "kind", "trust")


def find_personal_data(docs: DataFrame, name: str | None = None) -> DataFrame:
    """``docs``' rows as ``(row, doc_id, n_chars, base, spans)``: the seeds and
    all spans, each a list of (kind, start, end) by kind and start, where kind
    counts through KINDS and places are code points.  ``row`` is the column ``name``
    of ``docs``, in which equal values stand for equal texts, else a number."""
    shared_dir(docs.sparkSession)
    row = F.monotonically_increasing_id() if name is None else F.col(name)
    found = scan(docs.select(row.alias("row"), "doc_id", "text")).checkpoint(eager=True)
    seen = (found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
            .withColumn("pattern", F.explode("patterns")).drop("patterns"))
    patterns = trusted_patterns(seen.select("pattern", "string", "kind"))
    best = F.max_by("kind", F.struct("trust", -F.col("kind")))
    added = (seen.where("kind is null").drop("kind").join(patterns, "pattern")
             .groupBy("row", "start", "end").agg(best.alias("kind"))
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPANS))))
    return (found.join(added, "row", "left")
            .select("row", "doc_id", "n_chars", "base", spans.alias("spans")))


def spans_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind, as in ``[email]``; the
    length in ``n_chars`` follows, where there is one.  Null texts stay null."""
    def replaced(text: str | None, spans: list[dict] | None) -> str | None:
        if not text or not spans:
            return text
        out, done = [], 0
        for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= done:
                out += [text[done:s["start"]], f"[{KINDS[s['kind']]}]"]
            done = max(done, s["end"])
        return "".join([*out, text[done:]])

    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(replaced, texts.to_pylist(), spans.to_pylist()), pa.string())

    # Equal texts of one id have equal spans, so the pair's hash names a row.
    keyed = docs.withColumn("__row", F.sha2(F.concat_ws(
        " ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text"), 256))
    found = (find_personal_data(keyed, "__row")
             .where(F.size("spans") > 0).select(F.col("row").alias("__row"),
                                                F.col("spans").alias("__spans"))
             .dropDuplicates(["__row"]))
    cleaned = {"text": clean(F.col("text").cast("string"), "__spans")}
    out = keyed.join(found, "__row", "left").withColumns(cleaned)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(kind)))
    return out.select(*docs.columns)
