"""License phrases against a plain search, notices with changed words."""

from __future__ import annotations

import re
from collections import Counter

from salesflow.llm.licenses import PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text: str) -> tuple:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None,
            ",".join(sorted({x for _, x in at})))


def test_phrases_equal_a_plain_search(odd_docs, odd_texts, no_docs):
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                  for r in find_licenses(odd_docs).collect())
    assert got == Counter((i, *plain(t or "")) for i, t in odd_texts)
    assert find_licenses(no_docs).count() == 0


def test_notices_may_vary_but_not_much(spark):
    texts = ["x Permission is hereby granted, free of any charge, to any person obtaining a copy of "
             "this software and associated documentation files.",
             "Permission is hereby granted to enter.",
             "Apache License, Version 2.0. CC-BY-NC, under the mit License; CC by NC"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert (rows[0].labels, rows[0].base_labels) == ("mit", "")
    assert 0.75 <= rows[0].score < 1
    assert (rows[1].labels, rows[1].score) == ("", 0)
    assert rows[2].labels == rows[2].base_labels == "apache-2,cc-by-nc,mit"
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word, rows[2].score) == (4, 0, 12, 1)


def test_short_grant_lines(spark):
    lines = {"This work is licensed under the GNU General Public License, version 3.": "gpl",
             "GNU Lesser General Public License v2.1": "lgpl", "SPDX-License-Identifier: GPL-3.0": "gpl",
             "Released and licensed under the BSD license.": "bsd",
             "# SPDX-License-Identifier: MPL-2.0": "mpl",
             "The software is licensed under CC BY-SA 4.0": "cc-by-sa",
             "The general public may drive under this license in public.": "",
             "A driving license is issued under the traffic act.": ""}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    rows = {r.doc_id: r.labels for r in find_licenses(docs).collect()}
    assert [rows[i] for i in range(len(lines))] == list(lines.values())
