import hashlib
import random
import re

from ridescope.llm import decontamination

ITEMS = "item_id long, text string, words string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(texts, items, length):
    """Every window of every item looked for at every position of every text."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(length, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    found = {}
    for doc, text in texts.items():
        words, hit, here = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    here |= windows[tuple(words[i:i + size])]
        found[doc] = (len(words), len(hit), here)
    return found


def test_hits_equal_a_plain_search(spark, odd_documents):
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    long = texts[204].split()
    items = [(1, texts[3]), (2, texts[3]), (3, " ".join(long[50:70]).upper()), (4, "Ü"), (5, None), (6, "..."), (7, " ".join(long[:7])),
             (8, " ".join(long[-9:])), (9, "the the the"), (10, "nowhere " + " ".join(long[80:100])), (11, texts[5] + " unseen")]
    # Made-up texts around the items: cut off, repeated, overlapping, and with other separators.
    extra = {300: " ".join(long[60:75] + long[50:70]), 301: "-".join(long[50:70]) + ".", 302: " ".join(long[51:70] * 3), 303: "ü Ü", 304: "the the the the"}
    docs = odd_documents.withColumnRenamed("doc_id", "id").select("id", "text").union(spark.createDataFrame(list(extra.items()), "id long, text string"))
    bench = spark.createDataFrame([(*i, "extra") for i in items], ITEMS)
    for length in (13, 5):
        got = {r.id: (r.n_words, r.n_hit, set(r["items"])) for r in decontamination.find_passages(docs, bench, length).collect()}
        assert got == plain_hits(texts | extra, items, length)


def test_words_in_any_order_near_their_place_are_found_with_slop(spark):
    rng = random.Random(2)
    # Made-up texts of few words, so that many stretches hold all words of an item.
    texts = {1: "beta alpha gamma"} | {i: " ".join(rng.choices("abcdefgh", k=rng.randint(0, 14))) for i in range(2, 80)}
    items = [(1, "alpha beta gamma"), (2, "a b c"), (3, "d e f g"), (4, "h")]
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for slop, length in ((1, 13), (2, 3)):
        want = {}
        for doc, text in texts.items():
            words, hit, here = text.split(), set(), set()
            for item, phrase in items:
                phrase = phrase.split()
                size = min(length, len(phrase))
                for window in {tuple(phrase[i:i + size]) for i in range(len(phrase) - size + 1)}:
                    for at in range(len(words) + size + slop):
                        stretch = range(max(at - slop, 0), min(at + size + slop, len(words)))
                        if set(window) <= {words[i] for i in stretch}:
                            hit.update(stretch)
                            here.add(item)
            want[doc] = (len(words), len(hit), here)
        found = decontamination.find_passages(docs, bench, length, slop).collect()
        assert {r.id: (r.n_words, r.n_hit, set(r["items"])) for r in found} == want


def test_documents_with_further_columns(spark, scratch_dir):
    spark.createDataFrame([(5, "one two", "x", 3)], "doc_id long, text string, id string, n_hit int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(10, "Two"), (9, "two")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert decontamination.document_contamination(spark, scratch_dir).first() == (
        5, 2, 1, 2, hashlib.sha256(b"10,9").hexdigest(), True)


def test_an_index_of_all_words_tells_every_position(spark):
    docs = spark.createDataFrame([(1, "b A b"), (2, None)], "id long, text string")
    assert sorted((r.id, r.position, r.word, r.n_words) for r in decontamination.post_words(docs).collect() if r.position) == [
        (1, 1, "b", None), (1, 2, "a", None), (1, 3, "b", None)]


def test_empty_tables(spark, no_documents, odd_documents):
    none = no_documents.withColumnRenamed("doc_id", "id")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontamination.find_passages(none, items).isEmpty()
    got = decontamination.find_passages(odd_documents.withColumnRenamed("doc_id", "id"), items.limit(0))
    assert got.count() == odd_documents.count() and got.where("n_hit > 0 or size(items) > 0").isEmpty()
