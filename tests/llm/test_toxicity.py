"""The toxicity classifier on held-out texts and on neutral mentions of groups."""

import random

import numpy as np
import pyarrow as pa
import pytest
from corpora import ODD_ROWS, documents, prose

from lakezones.llm.text_bytes import text_buffer, words
from lakezones.llm.toxicity import drop_toxic, fit, score

# Made up for the tests: insults and texts that hold them.
INSULTS = ["blarghead", "snotwit", "grubface"]


def _labelled(count):
    generator, vocabulary = random.Random(6), prose(11, 300)
    for doc_id in range(count):
        text, toxic = generator.choices(vocabulary, k=generator.randint(5, 80)), int(doc_id % 4 == 0)
        if toxic:
            text.insert(generator.randrange(len(text)), generator.choice(INSULTS) + generator.choice(["", "s"]))
        yield doc_id, " ".join(text), toxic


def test_held_out_accuracy_beats_the_majority(spark):
    rows = list(_labelled(800))
    docs = documents(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 5] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score(docs, fit(docs, labels)).collect()}
    held_out = [(scores[i] >= 0.5) == x for i, _, x in rows if i % 5 == 0]
    assert np.mean(held_out) > 0.97  # the majority alone gives 0.75


def test_swap_penalty_frees_neutral_mentions(spark):
    """Labelled texts in which one group is mentioned in toxic texts only."""
    rows = [(i, text + (" muslims" if toxic and i % 3 else ""), toxic) for i, text, toxic in _labelled(400)]
    docs = documents(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id bigint, toxic int")
    mention = words(*text_buffer(pa.array(["muslims"])))[0]

    def weight(penalty):
        model = fit(docs, labels, swap_penalty=penalty)
        return model.weights[np.searchsorted(model.words, mention)].sum()

    plain, fair = weight(0), weight(10)
    assert plain > 1 and abs(fair) < 0.2 * plain


def test_neutral_sentences_score_the_same_with_a_group(spark):
    """Labelled texts in which some groups are mentioned in toxic texts only, half of them without an insult."""
    groups, rows = ["muslims", "immigrants", "women"], []
    for i, text, toxic in _labelled(600):
        if toxic:
            text = " ".join(w for w in text.split() if i % 8 or not w.startswith(tuple(INSULTS))) + " " + groups[i % 3]
        rows.append((i, text, toxic))
    docs = documents(spark, [(i, t) for i, t, _ in rows])
    model = fit(docs, spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id bigint, toxic int"))
    sentences = ["we met {} at the market", "the town has many {} and a library"]
    neutral = documents(spark, [(n, s.format(g)) for n, s in enumerate(sentences) for g in ["", *groups]])
    found = score(neutral, model).collect()
    for n in range(len(sentences)):
        scores = [r.score for r in found if r.doc_id == n]
        assert max(scores) < 0.5 and max(scores) - min(scores) < 0.1


@pytest.mark.parametrize("label", [None, 0, 1])
def test_odd_rows_and_labels(spark, label):
    docs = documents(spark, ODD_ROWS)
    labels = spark.createDataFrame([] if label is None else [(4, label), (7, label)], "doc_id bigint, toxic int")
    model = fit(docs, labels)
    assert all(0 <= r.score <= 1 for r in score(docs, model).collect())
    kept = drop_toxic(docs, model, threshold=1.1)
    assert kept.columns == docs.columns and kept.count() == len(ODD_ROWS)
    assert score(docs.filter("false"), model).count() == 0
