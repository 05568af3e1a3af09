"""Personal data (all made up) against plain patterns; learned contexts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from salesflow.llm.pii import KINDS, find_personal_data, identifiers, luhn, redact, spans_text
from salesflow.llm.queries import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text: str) -> list[tuple[int, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    return ([(0, *m.span()) for m in EMAIL.finditer(text)]
            + [(1, *m.span()) for m in IP.finditer(text)
               if all(int(p) <= 255 for p in m[0].split("."))]
            + [(2, *m.span()) for m in CARD.finditer(text)
               if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def test_formats_equal_plain_patterns():
    chance = random.Random(5)
    for _ in range(20_000):
        text = "".join(chance.choices("a.@-+1290 %(é", k=chance.randint(0, 24)))
        assert identifiers(text) == plain(text), text
    for text in ("4111 1111-1111 1111", "1.2.3.4.5.6.7.8 999.1.1.1.1", "x@y@z.com, a@b.c@d.e",
                 "+1 (017) 555-7713 +1+2 3333333", "٣٣٣.1.1.1"):
        assert identifiers(text) == plain(text)


def test_every_row_comes_back_with_its_seeds(odd_docs, odd_texts, no_docs):
    rows = find_personal_data(odd_docs).collect()
    assert Counter((r.doc_id, r.n_chars) for r in rows) == Counter(
        (i, len(t or "")) for i, t in odd_texts)
    assert find_personal_data(no_docs).count() == 0


def test_job_counts_every_kind(spark, scratch_dir):
    # Made-up addresses and numbers, several of a kind and kinds without those before them.
    texts = ["a@b.example, c@d.example and 10.0.0.1", "4111 1111 1111 1111 or +1 555 010 9999",
             "10.0.0.1 10.0.0.2 10.0.0.3", "+44 20 7946 0000", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    expected = set()
    for i, text in enumerate(texts):
        base = plain(text or "")
        listed = ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in base)
        expected.add((i, *(sum(k == kind for k, _, _ in base) for kind in range(len(KINDS))),
                      hashlib.sha256(listed.encode()).hexdigest()))
    found = personal_data(spark, scratch_dir).drop("spans").collect()
    assert {tuple(r) for r in found} == expected


def test_contexts_reveal_unseen_identifiers(spark):
    texts = [f"Hello, please write to user{i}@mail.example for details." for i in range(30)]
    texts += ["Hello, please write to someone[at]example7 for details.", "We sold 4000 cars in 2020.",
              "Hello, please write to someone[at]example for details.",
              "Hello, please write to some.one.example for details.",
              "Hello, please write to everybody for details."]
    docs = spark.createDataFrame([(i, t, len(t), "same") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long, row string")
    found = {r.doc_id: r for r in find_personal_data(docs).withColumn(
        "listed", spans_text(F.col("spans"))).collect()}
    assert found[0].listed == "email:23:41"
    assert (found[30].base, found[30].listed) == ([], "email:23:42")
    assert found[31].listed == found[34].listed == ""
    assert (found[32].listed, found[33].listed) == ("email:23:41", "email:23:39")
    clean = {r.doc_id: r for r in redact(docs).collect()}
    assert clean[30].text == "Hello, please write to [email] for details."
    assert clean[30].n_chars == len(clean[30].text)
    assert clean[31].text == texts[31]


def test_redaction_keeps_rows_and_columns(odd_docs, no_docs):
    clean = redact(odd_docs)
    assert clean.columns == odd_docs.columns
    assert Counter(map(tuple, clean.collect())) == Counter(map(tuple, odd_docs.collect()))
    assert redact(no_docs).count() == 0
