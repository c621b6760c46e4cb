import random
from collections import Counter

import numpy as np
import pytest

from ridescope.llm import quality


def plain_counts(text):
    words = (text or "").encode().split()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {run for run, n in Counter(runs).items() if n > 1}
    inside = {i + k for i, run in enumerate(runs) if run in often for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_counts_equal_a_plain_count(odd_documents):
    rng = random.Random(2)
    # Made-up junk: few words repeated in lines, with symbols.
    texts = ["\n".join(" ".join(rng.choices(["a", "b", "ü#", "c"], k=rng.randint(0, 7))) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    for text in [*texts, "", "\n \n", "x " * 9, *(r.text for r in odd_documents.where("doc_id < 30").collect())]:
        assert quality.text_counts(text.encode(), text.encode().split()) == plain_counts(text)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    good, bad = ["the", "river", "runs", "slowly", "past", "old", "stones"], ["win", "$$$", "click", "now!!!", "free", "cash", "###"]
    rows = [(i, " ".join(rng.choices(good if i % 3 else bad, k=rng.randint(12, 60))), int(i % 3 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality").where("doc_id < 400")


def test_unseen_documents_are_judged_rightly(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels)
    got = quality.judge_documents(docs.where("doc_id >= 400"), model).collect()
    right = sum((r.quality > 0.5) == (r.doc_id % 3 > 0) for r in got)
    assert len(got) == 200 and right >= 195
    assert all(r.kept == (r.quality >= 0.5 and not r.base_failed) for r in got)


def test_probabilities_match_frequencies():
    rng = random.Random(6)
    odds = np.array([rng.gauss(0, 2) for _ in range(4000)])
    good = np.array([rng.random() < 1 / (1 + np.exp(-(0.5 * x - 1))) for x in odds], float)
    slope, offset = quality.calibrate(odds, good)
    assert slope == pytest.approx(0.5, abs=0.1) and offset == pytest.approx(-1, abs=0.1)


def test_odd_documents_and_labels(spark, odd_documents, no_documents, labelled):
    one_kind = spark.createDataFrame([(1, 1), (2, 1), (2, None), (None, 0), (3, 5)], "doc_id long, quality int")
    assert quality.fit_quality(odd_documents, one_kind) is None
    got = {r.doc_id: r for r in quality.judge_documents(odd_documents, None).collect()}
    assert len(got) == odd_documents.count() and got[200].base_failed and not got[200].kept and got[204].n_words == 20_000
    model = quality.fit_quality(*labelled)
    assert quality.judge_documents(odd_documents, model).where("quality is null").isEmpty()
    assert quality.judge_documents(no_documents, model).isEmpty()
