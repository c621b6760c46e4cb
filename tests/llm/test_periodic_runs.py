import hashlib
import random

from ridescope.llm.periodic_runs import collapse, collapse_runs, find_runs, run_digests


def plain_runs(words):
    """Every run by trying all periods at all places."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(3000):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            period = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 6, 7, 15, 16, 17, 18, 46, 47, 48]))]
            words += (period * 9)[:rng.randint(1, 9 * len(period))]
        runs = find_runs(words)
        assert runs == plain_runs(words), words
        assert collapse(words, runs) == plain_collapse(words, runs)


def test_a_long_text_of_one_word():
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]


def test_odd_documents(odd_documents, no_documents):
    got = {r.doc_id: r for r in collapse_runs(odd_documents).collect()}
    assert len(got) == odd_documents.count() and got[200].text == got[202].text == ""
    for row in odd_documents.collect():
        words = (row.text or "").split()
        runs = find_runs(words)
        assert [tuple(r) for r in got[row.doc_id].runs] == runs and got[row.doc_id].text == " ".join(collapse(words, runs))
    assert run_digests(no_documents).isEmpty()


def test_digests_name_the_longest_run(spark):
    text = "x " + "a b " * 4 + "c " * 8 + "d"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, "\ta\x0bb ")], "doc_id long, text string")
    first, again, none, short = run_digests(docs).orderBy("doc_id").collect()

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert first == again == (1, 2, 1, 8, 2, 4000, sha("1,8,2\n9,8,1\n"), sha("x a b c d"))
    assert none == (2, 0, None, None, None, None, sha(""), sha(""))
    assert short[1:] == (0, None, None, None, None, sha(""), sha("a b"))
