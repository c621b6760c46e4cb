"""Licence texts inside documents, found by comparing word bigrams with licence templates.

The similarity of a passage and a template is the Dice coefficient of their word bigrams: twice the number
they share over the number they have. Texts are normalised to lower-case words first, so line breaks,
punctuation and markup do not count. A passage that reaches similarity ``t`` with a template of ``n``
bigrams has between ``n * t / (2 - t)`` and ``n * (2 - t) / t`` bigrams and shares at least the former;
templates of which a text holds fewer are skipped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import pairwise
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.license_texts import templates

WORD = re.compile(r"[^\W_]+")
#: Words before a notice that turn it into its opposite; "t" is what is left of "isn't".
NEGATIONS = {"not", "never", "longer", "t"}
MATCH_SQL = "array<struct<license:string,similarity:double,first_word:int,last_word:int>>"
MATCH = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()),
                            ("first_word", pa.int32()), ("last_word", pa.int32())]))


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise(WORD.findall(text.lower())))


class Templates:
    """Templates by the bigrams they hold."""

    def __init__(self, texts: list[tuple[str, str]], least: float):
        self.least, self.texts = least, [(name, Counter(bigrams(text))) for name, text in texts]
        self.sizes = [sum(counts.values()) for _, counts in self.texts]
        self.first = [next(iter(counts), None) for _, counts in self.texts]
        self.fewest = [ceil(n * least / (2 - least) - 1e-9) for n in self.sizes]
        self.holding = defaultdict(list)
        for number, (_, counts) in enumerate(self.texts):
            for pair in counts:
                self.holding[pair].append(number)

    def find(self, text: str) -> list[dict]:
        """The best passages for all templates, without overlaps, in order of their place.

        A passage after a negation, as in "not released under the MIT License", is left out.
        """
        holding, words = self.holding, WORD.findall(text.lower())
        shared = [(place, pair) for place, pair in enumerate(pairwise(words)) if pair in holding]
        places = defaultdict(list)
        for place, pair in shared:
            for number in holding[pair]:
                if self.fewest[number] <= len(shared):
                    places[number].append((place, pair))
        # Nothing less similar can take the place of a passage that equals its template, so those come first.
        passages, taken = [], np.zeros(len(words), bool)
        for number, hits in places.items():
            first = [i for i, (_, pair) in enumerate(hits) if pair == self.first[number]]
            passages += [p for p in self.passages(number, hits, first) if p["similarity"] == 1]
        for p in passages:
            taken[p["first_word"]:p["last_word"] + 1] = True
        for number, hits in places.items():
            passages += self.passages(number, hits, [i for i, (place, _) in enumerate(hits) if not taken[place]])
        # Of equally similar passages the longer one says more.
        passages.sort(key=lambda p: (-p["similarity"], p["first_word"] - p["last_word"], p["license"]))
        kept = []
        for p in passages:
            if all(p["last_word"] < k["first_word"] or p["first_word"] > k["last_word"] for k in kept):
                kept.append(p)
        return [p for p in sorted(kept, key=lambda p: p["first_word"]) if not (p["first_word"] and words[p["first_word"] - 1] in NEGATIONS)]

    def passages(self, number: int, hits: list, starts: list[int]) -> list[dict]:
        """Passages that are similar enough to one template: the best one from each of ``starts``, places in ``hits``."""
        name, counts = self.texts[number]
        n, fewest = self.sizes[number], self.fewest[number]
        longest = floor(n * (2 - self.least) / self.least + 1e-9)
        starts = [i for i in starts if i <= len(hits) - fewest and hits[i + fewest - 1][0] - hits[i][0] < longest]
        if not starts:
            return []
        # A bigram that the template has c times counts unless c earlier ones lie in the same passage.
        seen, before = defaultdict(list), np.full(len(hits), -1)
        for i, (_, pair) in enumerate(hits):
            if len(seen[pair]) >= counts[pair]:
                before[i] = seen[pair][-counts[pair]]
            seen[pair].append(i)
        places, found = np.array([place for place, _ in hits]), []
        for i in starts:
            start = hits[i][0]
            end = np.searchsorted(places, start + longest)
            similarity = 2 * np.cumsum(before[i:end] < i) / (places[i:end] - start + 1 + n)
            best = int(similarity.argmax())
            if similarity[best] >= self.least:
                found.append({"license": name, "similarity": float(similarity[best]), "first_word": start,
                              "last_word": int(places[i + best]) + 1})
        return found


def scan_licenses(docs: DataFrame, texts: list[tuple[str, str]] | None = None, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences in every row of ``docs``: ``id_col`` and ``licenses``, an array that is empty for most texts.

    Each entry has the licence, its similarity of at least ``least``, and the passage's first and last word.
    ``texts`` are (licence, template) pairs, by default the public ones of ``license_texts``. A null or
    empty text has no licence, repeated rows get a row each, and between equally similar templates the
    longer passage and then the first name wins.
    """
    known = docs.sparkSession.sparkContext.broadcast(Templates(templates() if texts is None else texts, least))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            found = [known.value.find(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, MATCH)], names=["id", "licenses"])

    return (docs.select(id_col, text_col).mapInArrow(scan, f"id {id_type}, licenses {MATCH_SQL}")
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence it is most clearly under.

    Returns ``doc_id``, ``license`` and its ``similarity`` (null if there is none), and all ``licenses``
    found.
    """
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    best = F.array_sort("licenses", lambda a, b: F.signum(b["similarity"] - a["similarity"]).cast("int"))
    return found.select("doc_id", F.get(best, F.lit(0))["license"].alias("license"),
                        F.array_max(F.transform("licenses", lambda x: x["similarity"])).alias("similarity"), "licenses")
