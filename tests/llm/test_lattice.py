import itertools
import math
from collections import Counter

import numpy as np
import pytest

from ridescope.llm import lattice, scoring
from ridescope.llm.language import UNKNOWN, detect_languages, fit_languages, held_out, keep_recognised, predict, sample_texts
from pyspark.sql import functions as F

PIECES = [b" a", b"ab", b" ab", b"b", b"a", b" ", b"abb"]


def cuts(word):
    """All segmentations of a word."""
    for n in range(len(word)):
        for at in itertools.combinations(range(1, len(word)), n):
            yield [word[a:b] for a, b in zip((0, *at), (*at, len(word)))]


def test_likelihood_and_expected_counts_sum_over_all_cuts():
    log_p = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T)
    words, counts = [b" ab", b" abbab", b" b", b" aaab"], np.array([2.0, 1.0, 3.0, 1.0])
    model = lattice.Lattice(PIECES)
    total, expected = np.zeros((len(words), 2)), np.zeros(len(PIECES))
    for i, word in enumerate(words):
        paths = [[PIECES.index(p) for p in cut] for cut in cuts(word) if all(p in PIECES for p in cut)]
        chance = np.array([[math.exp(log_p[path, m].sum()) for m in (0, 1)] for path in paths])
        total[i] = chance.sum(axis=0)
        for path, p in zip(paths, chance[:, 0] / total[i, 0]):
            np.add.at(expected, path, p * counts[i])
    assert np.exp(model.log_likelihood(words, log_p)) == pytest.approx(total)
    assert model.expected_counts(words, counts, log_p[:, 0]) == pytest.approx(expected)


def test_every_text_can_be_cut():
    pieces = lattice.vocabulary_pieces()
    model = lattice.Lattice(pieces)
    words = [b" x" * 1, " 你好ü".encode(), b" " + b"long" * 5000, b" \x00\x7f"]
    assert np.isfinite(model.log_likelihood(words, lattice.log_prior(len(pieces)))).all()


def test_languages_of_unseen_documents(odd_documents, no_documents):
    back = held_out(F.col("doc_id"))
    model = fit_languages(odd_documents.where(~back))
    got = {r.doc_id: r for r in detect_languages(odd_documents, model).collect()}
    texts = {r.doc_id: r for r in odd_documents.collect()}
    assert got.keys() == texts.keys()
    for i, row in texts.items():
        if any(c.isalpha() for c in row.text or ""):
            assert got[i].lang_pred == row.lang and 0.5 <= got[i].score <= 1
        else:
            assert (got[i].lang_pred, got[i].score) == (UNKNOWN, 0)
    kept = keep_recognised(odd_documents, model)
    assert sorted(kept.collect(), key=str) == sorted((r for r in texts.values() if any(c.isalpha() for c in r.text or "")), key=str)
    untrained = fit_languages(no_documents)
    assert {r.lang_pred for r in detect_languages(odd_documents, untrained).collect()} == {UNKNOWN}
    assert detect_languages(no_documents, model).isEmpty()


def test_rare_languages_are_learned_and_copies_count_once(spark):
    # Made-up texts: two rare languages beside a frequent one, of which a third of all rows are one text.
    rare = {"de": "der hund und die katze schlafen", "fr": "le chien et le chat dorment"}
    rows = [(f"the dog and cat sleep {i}", "en") for i in range(2000)] + [("the same words again", "en")] * 1000
    rows += [(f"{text} {i}", lang) for lang, text in rare.items() for i in range(3 if lang == "de" else 2)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(docs, max_docs=60)
    assert predict(model, [text.encode() for text in rare.values()])[0] == list(rare)
    numbered = docs.withColumn("model", F.when(F.col("lang") == "en", 0).when(F.col("lang") == "de", 1).otherwise(2))
    sampled = [r.model for r in sample_texts(numbered, [2001, 3, 2], 60).collect()]
    assert 25 < sampled.count(0) < 85 and sampled.count(1) == 3 and sampled.count(2) == 2
    everything = sample_texts(numbered, [2001, 3, 2], 10_000)
    assert everything.count() == 2006


@pytest.mark.parametrize("head_words", [300_000, 20])
def test_scores_and_base_scores(odd_documents, head_words):
    back = held_out(F.col("doc_id"), folds=7)
    got = {r.doc_id: r for r in scoring.score_documents(odd_documents, ~back, head_words=head_words).collect()}
    rows = odd_documents.withColumn("back", back).collect()
    train = [w for r in rows if not r.back for w in [*(r.text or "").encode().lower().split(), None]]
    count = Counter(train)
    assert got.keys() == {r.doc_id for r in rows}
    for r in rows:
        tokens = [*(r.text or "").encode().lower().split(), None]
        base = sum(math.log10((count.get(t, 0) + 1) / (len(train) + len(count) + 1)) for t in tokens)
        row = got[r.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in count for t in tokens), len(train))
        assert row.base_score == pytest.approx(base) and -1e7 < row.score < 0


def test_word_probabilities_sum_to_one():
    # One made-up language with two known words; the lattice may only spell three words.
    model = scoring.WordModel(np.array([2.0]), np.array([7.0]), np.array([[0.5, 0.75, 0.75]]), np.array([1.25]), 2)
    spelled = {"a": 0.5, "b": 0.3, "c": 0.2}
    counts, off = {"a": 4, "b": 1, "c": 0}, {"a": 0.75, "b": 0.5, "c": 0}
    p = sum((counts[w] - off[w] + (model.freed[0] + 1) * spelled[w]) / (model.tokens[0] + 2) for w in spelled)
    assert p + 10 ** model.log_end()[0] == pytest.approx(1)


def test_scoring_without_documents(odd_documents, no_documents):
    assert scoring.score_documents(no_documents, F.lit(True)).isEmpty()
    untrained = scoring.score_documents(odd_documents, F.lit(False)).collect()
    assert len(untrained) == odd_documents.count() and all(r.n_known == 0 and r.score < 0 for r in untrained)
