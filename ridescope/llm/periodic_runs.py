"""Stretches of text that repeat a few words over and over, found word by word.

A run is a stretch of words that equal those ``period`` places before them. It is a diagonal in the table of
all equal pairs of words: for each word, earlier occurrences lengthen the diagonals of their lags, and a
diagonal that ends long enough is a run. Following every earlier occurrence would take the square of a
frequent word's count, so occurrences are told apart by the words after them. A block of ``size`` words that
lies in a run of a period up to ``size + 1`` last occurred exactly one period earlier, so one diagonal at a
time is active, the one of the latest occurrence. Longer periods are followed through longer blocks, each
three of the last ones. Texts without repeated blocks, nearly all, are done after the first.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 6, 4


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of at least 6 words and 4 periods as ``(start, length, period)``, in that order.

    The period is the smallest one of the run, and no word beside the run continues it.
    """
    runs, size, covered = [], MIN_WORDS - 1, 0
    blocks = list(zip(*[words[i:] for i in range(size)]))
    while len(blocks) > len(numbers := dict.fromkeys(blocks)):
        latest, active, matches = {}, 0, 0
        for at, block in enumerate(blocks):
            lag = at - latest.get(block, at)
            latest[block] = at
            if lag == active:
                matches += 1
            else:
                runs += _ended(at, matches, active, size, covered)
                active, matches = lag, 1
        runs += _ended(len(blocks), matches, active, size, covered)
        # Numbers stand for the blocks, so that longer ones take no longer to compare.
        for number, block in enumerate(numbers):
            numbers[block] = number
        named = [numbers[block] for block in blocks]
        blocks = list(zip(named, named[size:], named[2 * size:]))
        size, covered = 3 * size, size + 1
    return sorted(runs)


def _ended(at: int, matches: int, period: int, size: int, covered: int) -> list[tuple[int, int, int]]:
    """The run of a diagonal of ``matches`` blocks that ended before block ``at``, if it is one."""
    length = matches + size + period - 1
    if covered < period <= size + 1 and length >= max(MIN_WORDS, MIN_PERIODS * period):
        return [(at - matches - period, length, period)]
    return []


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that any run holds after its first period."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > done:
            kept += words[done:max(start, done)]
            done = end
    return kept + words[done:]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the text with each run cut down to its first period, and the ``runs`` that it had.

    Words are what ASCII white space separates; a collapsed text joins them by single spaces. A null text
    counts as empty. Every row gives one row, repeated ones too, and other columns are not looked at.
    """
    def find(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                texts, found = [], []
                for text in some.column(1).cast(pa.binary()):
                    words = (text.as_py() or b"").split()
                    found.append(runs := find_runs(words))
                    texts.append(b" ".join(collapse(words, runs) if runs else words))
                columns = [some.column(0), pa.array(texts, pa.binary()).cast(pa.string()),
                           pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found], run_type)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "runs"])

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"id {id_type}, text string, runs array<struct<start: long, length: long, period: long>>"
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(find, schema).withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """A row for each document with its runs in short form.

    ``n_runs``, then ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a period) of the
    longest run, nulls without one; ``runs_sha256`` of all runs as lines, and ``collapsed_sha256`` of the text
    without them. Of equally long runs the first counts.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        "longest.period", F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
