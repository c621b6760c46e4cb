"""Benchmark passages in training documents, by a positional inverted index.

The index stores where each word occurs: one posting for each document and position. A phrase is looked up
from its rarest words: their posting lists, each moved back by the word's offset in the phrase, are
intersected, and only documents in which they meet are compared with the phrase word by word. With ``slop``,
words may lie in any order in a stretch that reaches that far beyond the phrase.

All steps are DataFrame operations. The index is used for one set of test items here, so it keeps the
postings of their words only; ``post_words`` without ``terms`` keeps all, for a stored index. It is written
in the order of the documents and never shuffled by word, so a very frequent word makes no hot partition.
Shuffled are the postings of the rarest words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators.broadcast import broadcast_if_small
from ridescope.storage import materialize

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The lower-cased words of a text from position 1 on. Position 0, and the last one after a separator, is
    empty.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.split(F.concat(F.lit(" "), lowered), SEPARATORS)


def n_words(words: Column) -> Column:
    """The number of words in what ``split_words`` returns."""
    return F.size(words) - 1 - F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)


def post_words(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """The positional index of ``docs`` (``id``, ``text``): ``id``, ``position``, ``word``.

    Each document also has a posting of the empty word at position 0 that tells its number of words,
    ``n_words``. ``terms`` limits the index to the words of a table.
    """
    words = docs.select("id", split_words(F.col("text")).alias("words")).withColumn("n_words", n_words(F.col("words")))
    postings = words.select("id", "n_words", F.posexplode("words").alias("position", "word")).where(
        "position = 0 or word <> ''")
    if terms is not None:
        postings = postings.join(broadcast_if_small(terms.select("word").union(
            terms.sparkSession.range(1).select(F.lit("")))), "word", "left_semi")
    told_once = F.when(F.col("position") == 0, F.col("n_words")).alias("n_words")
    return materialize(postings.select("id", "position", "word", told_once), "postings")


def phrase_windows(items: DataFrame, length: int) -> DataFrame:
    """Test items (``item_id``, ``text``) as ``item``, ``item_id``, ``words`` and their windows' ``size``.

    An item of fewer than ``length`` words is one window; one without words has none.
    """
    found = items.select(F.xxhash64("item_id", "text").alias("item"), "item_id",
                         split_words(F.col("text")).alias("words")).distinct()
    return materialize(found.withColumn("n", n_words(F.col("words"))).where("n > 0").select(
        "item", "item_id", F.expr("slice(words, 1, n + 1)").alias("words"),
        F.least("n", F.lit(length)).alias("size")), "items")


def rarest_words(items: DataFrame, postings: DataFrame) -> DataFrame:
    """The offsets ``first`` and ``second`` of the two rarest words of every window (``item``, ``start``).

    A window with a word that no document has cannot occur and is left out.
    """
    frequency = postings.groupBy("word").agg(F.count("*").alias("n"))
    placed = items.select("item", "size", F.posexplode("words").alias("offset", "word")).where("offset > 0")
    count = F.struct("offset", F.coalesce("n", F.lit(0)).alias("n"))
    counted = (placed.join(frequency, "word", "left").groupBy("item", "size")
               .agg(F.array_sort(F.collect_list(count)).alias("counts")))
    starts = F.explode(F.expr("sequence(1, size(counts) - size + 1)")).alias("start")
    rarest_first = F.array_sort(F.transform(F.slice("counts", F.col("start"), F.col("size")),
                                            lambda c: F.struct(c["n"].alias("n"), c["offset"].alias("offset"))))
    windows = counted.select("*", starts).select("item", "start", rarest_first.alias("rare"))
    return materialize(windows.where("rare[0].n > 0").select(
        "item", "start", F.expr("rare[0].offset").alias("first"),
        F.expr("coalesce(get(rare, 1), rare[0]).offset").alias("second")), "rare-words")


def meeting_places(items: DataFrame, windows: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Where the lists of windows' rarest words meet: ``id``, ``item``, ``shift`` and the windows' ``starts``.

    ``shift`` is the distance from a word's offset in the item to its position in the document.
    """
    words = items.select("item", "size", F.posexplode("words").alias("offset", "word"))
    rare = (windows.select("item", F.explode(F.array("first", "second")).alias("offset")).distinct()
            .join(words, ["item", "offset"]))
    lists = postings.where("word <> ''").join(broadcast_if_small(materialize(rare, "looked-up")), "word").select(
        "id", "item", "size", "offset", (F.col("position") - F.col("offset")).alias("shift"))
    if slop:
        # A word may lie anywhere in the stretch, so it can meet the others at every shift that covers it.
        reach = F.col("size") - 1 + slop
        lists = lists.select("id", "item", "offset", F.explode(F.sequence(
            F.col("shift") - reach, F.col("shift") + reach)).alias("shift"))
    met = lists.groupBy("id", "item", "shift").agg(F.collect_set("offset").alias("offsets"))
    by_item = windows.groupBy("item").agg(F.collect_list(F.struct("start", "first", "second")).alias("windows"))
    starts = F.transform(F.filter("windows", lambda w: F.array_contains("offsets", w["first"])
                                  & F.array_contains("offsets", w["second"])), lambda w: w["start"])
    return (met.join(broadcast_if_small(materialize(by_item, "windows")), "item")
            .select("id", "item", "shift", starts.alias("starts")).where("size(starts) > 0"))


def occurring_spans(read: DataFrame, slop: int) -> DataFrame:
    """Compare texts with the items that may occur in them: ``id`` and, by item, the ``spans`` of its windows.

    ``read`` has the words of each text (``text_words``) and its meeting places (``met``). A span reaches from
    its first word up to the word after its last.
    """
    if slop:
        first, end = f"greatest(m.shift + s + 1 - {slop}, 2)", f"m.shift + s + 1 + m.size + {slop}"
        occurs = f"size(array_except(slice(m.words, s + 1, m.size), slice(text_words, {first}, {end} - {first}))) = 0"
    else:
        occurs = "slice(text_words, m.shift + s + 1, m.size) = slice(m.words, s + 1, m.size)"
    found = F.expr(f"""
        transform(met, m -> struct(m.item_id as item_id, transform(
            filter(m.starts, s -> m.shift + s > 0 and {occurs}),
            s -> struct(greatest(m.shift + s - {slop}, 1) as a,
                        least(m.shift + s + m.size + {slop}, n + 1) as b)) as spans))""")
    return (read.withColumn("n", n_words(F.col("text_words"))).select("id", found.alias("found"))
            .select("id", F.filter("found", lambda m: F.size(m["spans"]) > 0).alias("found")).where("size(found) > 0"))


def find_passages(docs: DataFrame, items: DataFrame, length: int = 13, slop: int = 0) -> DataFrame:
    """Words of every document inside windows of test items: ``id``, ``n_words``, ``n_hit`` and ``items``.

    ``docs`` has ``id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. A
    window is ``length`` words of an item in a row. With ``slop`` 0 it occurs where the document has the
    same words in a row. Otherwise it occurs where all its words lie in the stretch that reaches ``slop``
    words beyond it on either side, in any order, and that stretch is hit. ``items`` has the ids of items
    with windows that occur. A null text has no words. Rows that share an id are searched together and get
    the same hits.
    """
    docs = docs.select("id", "text")
    items = phrase_windows(items, length)
    postings = post_words(docs, items.select(F.explode("words").alias("word")).where("word <> ''").distinct())
    met = meeting_places(items, rarest_words(items, postings), postings, slop)
    candidates = materialize(met.join(broadcast_if_small(items), "item").groupBy(F.col("id").alias("met_id")).agg(
        F.collect_list(F.struct("item_id", "words", "size", "shift", "starts")).alias("met")), "meeting-places")

    same_id = F.col("id").eqNullSafe(F.col("met_id"))
    few = docs.join(broadcast_if_small(candidates.select("met_id")), same_id, "left_semi")
    read = few.join(candidates, same_id).select("id", "met", split_words(F.col("text")).alias("text_words"))
    # Sorted spans may overlap: each adds what lies beyond the end of those before it.
    n_hit = F.expr("""
        aggregate(array_sort(flatten(found.spans)), struct(0 as upto, 0 as n_hit),
                  (acc, x) -> struct(greatest(acc.upto, x.b) as upto,
                                     acc.n_hit + greatest(0, x.b - greatest(acc.upto, x.a)) as n_hit)).n_hit""")
    hits = occurring_spans(read, slop).select("id", n_hit.alias("n_hit"), F.col("found.item_id").alias("items"))
    hits = materialize(hits.groupBy(F.col("id").alias("hit_id")).agg(
        F.max("n_hit").cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")), "hits")
    everyone = postings.where("position = 0").select("id", F.col("n_words").cast("long").alias("n_words"))
    no_items = F.array().cast(hits.schema["items"].dataType)
    return everyone.join(broadcast_if_small(hits), F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", no_items).alias("items"))


def contaminated() -> Column:
    """A document is contaminated if at least a twentieth of its words belongs to test items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stems from the ``benchmark`` table, by windows of 13 words.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted item ids) and
    ``contaminated``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_passages(docs.select(F.col("doc_id").alias("id"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), contaminated().alias("contaminated"))
