"""Replacing personal data and secrets by surrogates of the same kind.

Detected entities are e-mail addresses, telephone numbers, payment cards, IPv4 addresses, secrets after a
word like ``password=``, and names after a title, wherever the same text repeats them. A surrogate is drawn from a keyed hash of the entity, so
the same entity gets the same surrogate in every document, and without the key nobody can go back. It
matches its entity: letters stay letters of the same script and case, digits stay digits, card numbers keep
their check digit valid, and names keep their gender. The gender of a given name is what its titles tell in
the whole corpus; one that goes with titles of both, or of none, gets a name for anybody.

Different entities must stay different. The surrogates of all entities in the corpus are compared: where two
coincide, or one equals a real entity, all but one draw again. Documents are then rewritten in one pass that
needs to be told only about the few entities that drew more than once, and given names whose gender it cannot tell.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators.broadcast import broadcast_if_small
from ridescope.storage import materialize

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Titles before a name, by the gender they tell.
TITLES = {"male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"],
          "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"],
          "any": ["Dr", "Prof"]}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
#: Telephone numbers as written within a country: North America, Russia, those that begin with 0, and nine digits as in Spain.
NATIONAL = (r"(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"8[ -]?(?:\(\d{3,5}\) ?|\d{3}[ -])\d{1,3}[ -]\d\d[ -]?\d\d",
            r"0[1-9](?:[ .-]?\d\d){4}",
            r"(?=(?:[ ()/-]{0,3}\d){9})"
            r"(?:\(0[1-9]\d{0,4}\)|0[1-9]\d{0,4})(?: ?[/-] ?| )?\d{2,4}(?:[ -]?\d{2,4}){1,3}",
            r"[6-9]\d\d(?:[ -]\d{3}){2}(?! \d{3})|[6-9]\d\d(?:[ -]\d\d){3}")
DATE = r"\d\d[.-]\d\d[.-](?:19|20)\d\d"
CAPITALISED = r"[^\W\d_a-zа-яё][^\W\d_]+(?:-[^\W\d_]+)?"
#: Kind, characters or words without which a text has none, and pattern; the group ``it`` is what gets
#: replaced. The first match at a place wins.
PATTERNS = [
    ("secret", "=:", re.compile(r"(?:token|password|passwd|secret|api[_-]?key)\W{0,4}[=:]\W{0,4}(?P<it>[\w+/-]{8,})", re.I)),
    ("email", "@", re.compile(r"(?P<it>[\w.%+-]+@\w[\w-]*(?:\.\w[\w-]*)+)")),
    ("phone", "+", re.compile(r"(?P<it>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3})(?!\d)")),
    ("card", "0123456789", re.compile(r"(?<![\d.])(?P<it>\d(?:[ -]?\d){12,18})(?![\d.]*\d)")),
    ("address", ".", re.compile(rf"(?<![\d.])(?P<it>{OCTET}(?:\.{OCTET}){{3}})(?!\.?\d)")),
    ("phone", "0123456789", re.compile(rf"(?<![\w+])(?<!\d[.,/-])(?!{DATE})(?P<it>{'|'.join(NATIONAL)})(?![.,/-]?\d)")),
]
NAMED = re.compile(rf"\b(?P<title>{'|'.join(GENDER)})\b\.? (?:(?P<given>{CAPITALISED}) )?(?P<family>{CAPITALISED})")
PART = re.compile(r"[^\W\d_]+")
WORD = re.compile(rf"{PART.pattern}(?:-{PART.pattern})*")
#: Lower-case letters of each script that a surrogate may use, and endings of given names by gender.
SCRIPTS = {"latin": ("bdfgklmnprstvz", "aeiou", {"male": "on", "female": "ia", "any": "el"}),
           "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"male": "ан", "female": "ия", "any": "ей"}),
           "greek": ("βγδζκλμνπρστ", "αειου", {"male": "ος", "female": "ια", "any": "ις"})}


def script_of(text: str) -> str:
    if re.search("[Ѐ-ӿ]", text):
        return "cyrillic"
    return "greek" if re.search("[Ͱ-Ͽ]", text) else "latin"


def phone_number(text: str) -> str:
    """The digits of a telephone number, with its country's where the form tells the country."""
    digits = re.sub(r"\D", "", text)
    if text.startswith("+") or digits.startswith("0"):
        return digits
    return "1" + digits if len(digits) == 10 else "7" + digits[1:] if len(digits) == 11 and digits[0] == "8" else digits


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Entities of a text in order, without overlaps: start, end, kind and canonical form.

    Forms that mean the same entity have one canonical form, such as a number with and without spaces. Once
    a title tells a name, the name is found throughout the text, wherever it is capitalised.
    """
    found = []
    for kind, signs, pattern in PATTERNS:
        if any(sign in text for sign in signs):
            for match in pattern.finditer(text):
                value = match["it"]
                same = (phone_number(value) if kind == "phone" else re.sub(r"\D", "", value) if kind == "card"
                        else value.lower() if kind == "email" else value)
                found.append((*match.span("it"), kind, same))
    if any(title in text for title in GENDER):
        names = {}
        for match in NAMED.finditer(text):
            if match["given"]:
                found.append((*match.span("given"), f"given-{GENDER[match['title']]}", match["given"].lower()))
                names.setdefault(match["given"].lower(), found[-1][2])
            found.append((*match.span("family"), "family", match["family"].lower()))
            names.setdefault(match["family"].lower(), "family")
        for match in WORD.finditer(text) if names else ():
            # A part of a double name counts where the whole is not known.
            for part in [match] if match[0].lower() in names else PART.finditer(text, *match.span()):
                if part[0].lower() in names and part[0][0].isupper():
                    found.append((*part.span(), names[part[0].lower()], part[0].lower()))
    taken, kept = [], []
    for entity in found:
        if all(entity[1] <= a or entity[0] >= b for a, b in taken):
            taken.append(entity[:2])
            kept.append(entity)
    return sorted(kept)


class Draw:
    """Numbers that follow from the key, the entity and how often it has drawn before."""

    def __init__(self, key: bytes, kind: str, same: str, attempt: int):
        start = hmac.new(key, f"{kind}\0{same}\0{attempt}".encode(), hashlib.sha256).digest()
        self.bytes = (b for i in count() for b in hashlib.sha256(start + i.to_bytes(4, "big")).digest())

    def below(self, n: int) -> int:
        return int.from_bytes(bytes(next(self.bytes) for _ in range(4)), "big") % n

    def of(self, choices: str) -> str:
        return choices[self.below(len(choices))]

    def like(self, text: str, hexadecimal: bool = False) -> str:
        """Text with every letter and digit replaced by one of its kind."""
        consonants, vowels, _ = SCRIPTS[script_of(text)]
        letters = "abcdef" if hexadecimal else consonants + vowels
        return "".join(self.of("0123456789") if c.isdigit() else self.of(letters.upper() if c.isupper() else letters)
                       if c.isalpha() else c for c in text)


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(key: bytes, kind: str, same: str, attempt: int = 0) -> str:
    """The canonical surrogate of an entity. After a few attempts it may be longer, for forms with few
    alternatives.
    """
    draw, longer = Draw(key, kind.partition("-")[0], same, attempt), attempt // 4
    if kind == "address":
        return ".".join(str(1 + draw.below(223) if i == 0 else draw.below(256)) for i in range(4))
    if kind == "card":
        body = same[0] + draw.like(same[1:-1])
        return body + (check_digit(body) if check_digit(same[:-1]) == same[-1] else draw.of("0123456789"))
    if kind == "phone":
        return same[:1] + draw.like(same[1:])
    if kind == "email":
        name, _, domain = same.partition("@")
        host, dot, top = domain.rpartition(".")
        return f"{draw.like(name + 'x' * longer)}@{draw.like(host)}{dot}{top}"
    if kind == "secret":
        return draw.like(same, hexadecimal=re.fullmatch("[0-9a-fA-F]+", same) is not None)
    consonants, vowels, endings = SCRIPTS[script_of(same)]
    syllables = "".join(draw.of(consonants) + draw.of(vowels) for _ in range(max(2, len(same) // 2 - 1) + longer))
    return syllables + (endings[kind.removeprefix("given-")] if kind != "family" else draw.of(consonants))


def in_form_of(original: str, kind: str, new: str) -> str:
    """A canonical surrogate in the written form of the entity it replaces."""
    if kind in ("phone", "card"):
        old = re.sub(r"\D", "", original)
        # Without its country, a number takes the last digits; otherwise its first digit tells the form.
        digits = iter(new[-len(old):] if len(old) < len(new) else old[0] + new[1:])
        return "".join(next(digits) if c.isdigit() else c for c in original)
    if kind == "email":
        return new.upper() if original.isupper() else new
    if kind == "family" or kind.startswith("given-"):
        return new.upper() if original.isupper() else new.capitalize()
    return new


def one_gender(mentions: DataFrame) -> DataFrame:
    """The distinct entities (``kind``, ``same``) of ``mentions``, each given name with one gender only."""
    told = F.when(F.col("kind") != "given-any", F.col("kind"))
    return (mentions.select("kind", "same").distinct().groupBy(base_kind(F.col("kind")).alias("base"), "same")
            .agg(F.min(told).alias("least"), F.max(told).alias("most"))
            .select(F.when(F.col("least") == F.col("most"), F.col("least")).otherwise("given-any").alias("kind"), "same"))


def base_kind(kind: Column) -> Column:
    """An entity's kind without the gender."""
    return F.substring_index(kind, "-", 1)


def assign(entities: DataFrame, key: bytes) -> DataFrame:
    """How often each distinct entity (``kind``, ``same``) had to draw again: ``attempt`` is 0 for nearly all."""
    def draw(batches):
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(
                [surrogate(key, *row) for row in rows], pa.string())], names=["kind", "same", "attempt", "new"])

    schema = "kind string, same string, attempt int, new string"
    drawn = materialize(entities.withColumn("attempt", F.lit(0)).mapInArrow(draw, schema), "surrogates")
    real = entities.select("kind", F.col("same").alias("new"))
    while True:
        first = drawn.groupBy("kind", "new").agg(F.min("same").alias("first"), F.count("*").alias("n")).where("n > 1")
        lost = (drawn.join(first, ["kind", "new"]).where("same <> first").select("kind", "same", "attempt")
                .union(drawn.join(real, ["kind", "new"], "left_semi").select("kind", "same", "attempt")).distinct())
        lost = materialize(lost, "surrogate-collisions")
        if lost.isEmpty():
            return drawn
        again = lost.withColumn("attempt", F.col("attempt") + 1).mapInArrow(draw, schema)
        drawn = materialize(drawn.join(lost, ["kind", "same"], "left_anti").unionByName(again), "surrogates")


def replace_entities(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_col`` with surrogates for all entities, and ``n_replaced``, for every row of
    ``docs``.

    A null text stays null. Other columns are left out. Rows that share an id are rewritten alike.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def detect(batches):
        for batch in batches:
            rows = [(number, kind, same) for number, text in enumerate(batch.column(1).to_pylist())
                    for kind, same in {entity[2:] for entity in find_entities(text or "")}]
            number, kind, same = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(number, pa.int64())), pa.array(kind, pa.string()),
                                              pa.array(same, pa.string())], names=["id", "kind", "same"])

    mentions = materialize(docs.mapInArrow(detect, f"id {id_type}, kind string, same string"), "mentions")
    drawn = assign(materialize(one_gender(mentions), "entities"), key)
    # Documents know the rest: entities that drew once, and given names whose titles tell the gender they have everywhere.
    untold = (drawn.where("attempt > 0 or kind like 'given-%'")
              .select(base_kind(F.col("kind")).alias("base"), "same", F.col("kind").alias("kept_kind"), "attempt"))
    again = materialize(
        mentions.withColumn("base", base_kind(F.col("kind"))).join(untold, ["base", "same"]).where("attempt > 0 or kind <> kept_kind")
        .groupBy(F.col("id").alias("again_id"))
        .agg(F.collect_set(F.struct("kind", "same", "kept_kind", "attempt")).alias("again")), "drawn-again")

    def rewrite(batches):
        for batch in batches:
            texts, replaced = [], []
            for text, again in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                known = {(x["kind"], x["same"]): (x["kept_kind"], x["attempt"]) for x in again or ()}
                parts, at = [], 0
                entities = find_entities(text or "")
                for start, end, kind, same in entities:
                    kept_kind, attempt = known.get((kind, same), (kind, 0))
                    new = surrogate(key, kept_kind, same, attempt)
                    parts += [text[at:start], in_form_of(text[start:end], kind, new)]
                    at = end
                texts.append("".join([*parts, text[at:]]) if entities else text)
                replaced.append(len(entities))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(replaced, pa.int64())],
                                             names=["id", "text", "n_replaced"])

    told = docs.join(broadcast_if_small(again), F.col("id").eqNullSafe(F.col("again_id")), "left")
    return (told.select("id", "text", "again").mapInArrow(rewrite, f"id {id_type}, text string, n_replaced long")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def document_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets: ``doc_id``, ``text`` and ``n_replaced``.

    The key is the session's setting ``spark.ridescope.surrogateKey``. Without one, each run has a key of
    its own, which is then forgotten: surrogates agree within the result and not between runs.
    """
    key = spark.conf.get("spark.ridescope.surrogateKey", None)
    return replace_entities(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            key.encode() if key else secrets.token_bytes(32))
