"""Quality and toxicity: accuracy on held-out texts and odd inputs.

The texts, the insults and the junk among them are made up for the test."""

from __future__ import annotations

import random

import pytest

from salesflow.llm.quality import fit_quality, score_quality
from salesflow.llm.toxicity import fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    chance = random.Random(6)
    parts = ["ver", "en", "tion", "the", "ing", "an", "re", "ou", "st", "ly"]
    words = ["".join(chance.choices(parts, k=chance.randint(1, 3))) for _ in range(600)]
    docs, labels = [], []
    for i in range(900):
        text = chance.choices(words, k=chance.randint(40, 250))
        good, toxic = int(i % 4 != 0), int(i % 5 == 0)
        if toxic:
            for _ in range(3):
                text[chance.randrange(len(text))] = chance.choice(["blockhead", "nitwit", "numbskull"])
        if not good:
            text = [w.upper() + "!!" for w in text]
        docs.append((i, " ".join(text)))
        labels.append((i, good, toxic))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("fit,score,target", [(fit_quality, score_quality, "quality"),
                                              (fit_toxicity, score_toxicity, "toxic")])
def test_held_out_accuracy_and_odd_rows(labelled, odd_docs, no_docs, fit, score, target):
    docs, labels = labelled
    model = fit(docs, labels)
    rows = score(docs, model).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.predicted == r[target] for r in rows) / len(rows) > 0.93
    scored = score(odd_docs, model)
    assert scored.count() == odd_docs.count()
    assert scored.where("score between 0 and 1 and predicted in (0, 1)").count() == scored.count()
    assert score(no_docs, model).count() == 0


@pytest.mark.parametrize("fit,score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_without_labels_every_score_is_the_known_share(labelled, fit, score):
    docs, labels = labelled
    for some in (labels.where("false"), labels.where("quality = 1 and toxic = 0")):
        assert score(docs, fit(docs, some)).select("score").distinct().count() == 1


def test_very_short_labelled_texts(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2] * (1 + i % 2)) for i in range(600)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    assert score_quality(docs, fit_quality(docs, labels)).where("score between 0 and 1").count() == 600


def test_long_texts_are_scored_in_parts_with_the_same_windows():
    from salesflow.llm import toxicity
    size = toxicity.WINDOWS_AT_ONCE * toxicity.STRIDE
    for n in (0, 5, 24, 25, size - 1, size + 8, size + 9, 2 * size + 30, 3 * size + 7):
        words = [str(i) for i in range(n)]

        def seen(texts):
            flat = [w for t in texts for w in t] + [None]
            return {tuple(flat[p] for p in row) for row in toxicity.windows([*map(len, texts)])[1]}
        assert seen(toxicity.parts_of(words)) == seen([words])


def test_a_text_with_very_many_different_words(labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels)
    text = " ".join(f"w{i}" for i in range(250_000))
    assert all(0 <= score <= 1 for score in model.score([text, text + " numbskull", ""]))
