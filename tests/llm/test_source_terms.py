import random
import re
from collections import Counter, defaultdict

from ridescope.llm.source_terms import count_terms, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, min_docs, top):
    """The whole report with dense sums over all kept terms."""
    counts, docs, names = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        names[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, sources in names.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(part, source, items):
            return [(lang, source, part, item, value, i) for i, (item, value) in
                    enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())), 1)]

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            out.update(ranked("pair", s, [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources - {s}]))
            out.update(ranked("term", s, [(t, f(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]])[:top])
    return out


def test_equals_dense_sums(spark):
    rng = random.Random(8)
    words = ["Über", "über", "the", "THE", "a-b", "don't", "x1y", "日本", "é", "zz", "q"]
    # Made-up documents with null and empty values, a source without terms and a language that keeps none.
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "É", None]))
            for _ in range(200)]
    rows += [(None, "en", "empty"), ("12 !", "en", "digits"), ("once", "fr", "s1"), (None, "fr", "s2"), ("alone", "it", "s1")] + [("zz", "en", "s1")] * 5
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "'x' as term", "2 as rank")
    for min_docs in (3, 10):
        got = source_divergence(docs.repartition(3), min_docs, 4).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_divergence(rows, min_docs, 4)


def test_tasks_that_hold_few_terms_lose_none(spark, odd_documents, no_documents):
    parts = count_terms(odd_documents, held=10).groupBy("lang", "source", "term").sum("n", "docs")
    assert sorted(parts.collect()) == sorted(count_terms(odd_documents.coalesce(1)).collect())
    assert source_divergence(no_documents).isEmpty()
