import re

from ridescope.llm import surrogates
from pyspark.sql import functions as F

# Made-up personal data and credentials.
TEXTS = [
    (1, "Write to anna.k@mail3.example.com or call +1 (614) 555-8001. Card 4929 9636 8986 1572, 4929963689861572."),
    (2, "ANNA.K@MAIL3.EXAMPLE.COM from 10.20.30.40. password=ab12cd34ef TOKEN = \"9233A8ECF7C5B09FE5949719B6B82BC439E9329B\""),
    (3, "Frau Anna Müller met Mr John Smith. Mr Smith left. господин Иван Петров, госпожа Анна Петрова."),
    (4, None), (5, ""), (6, "Nothing here, version 1.2.3 of 2024-01-01 costs 12,50."), (6, "Mr Smith again"),
]


def rewritten(spark, key=b"key"):
    docs = spark.createDataFrame([(*t, "x") for t in TEXTS], "doc_id long, text string, n_replaced string")
    return [(r.doc_id, r.text, r.n_replaced) for r in surrogates.replace_entities(docs, key).orderBy("doc_id", F.desc("text")).collect()]


def test_surrogates_keep_form_and_identity(spark):
    rows = rewritten(spark)
    one, two, three = (text for _, text, _ in rows[:3])
    mail, phone, spaced, card = re.search(r"to (\S+@\S+) or call (\+1? ?.*?)\. Card ([\d ]+), (\d+)\.", one).groups()
    assert mail.upper() in two and re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", phone)
    assert spaced.replace(" ", "") == card and surrogates.check_digit(card[:-1]) == card[-1]
    assert re.search(r'password=[0-9a-f]{10} TOKEN = "[0-9A-F]{40}"', two)
    john, family, again = re.search(r"met Mr (\w+) (\w+)\. Mr (\w+) left", three).groups()
    assert family == again and john.endswith("on") and re.search(r"Frau \w+ia ", three) and re.search("господин [А-я]+ан ", three)
    assert f"Mr {family} again" in [text for _, text, _ in rows]
    whole = " ".join(text or "" for _, text, _ in rows)
    for secret in ("anna", "614", "8001", "4929963689861572", "10.20", "ab12cd34ef", "9233A8", "Smith", "Müller", "Иван"):
        assert secret not in whole
    assert [r for r in rows if r[0] in (4, 5)] == [(4, None, 0), (5, "", 0)]
    assert (6, TEXTS[5][1], 0) in rows


def test_the_key_decides(spark):
    assert rewritten(spark) == rewritten(spark) != rewritten(spark, b"other")


def test_different_entities_stay_different(spark):
    # Made-up one-letter addresses: so few surrogates have their form that many draws coincide.
    names = [f"{a}{b}@c.de" for a in "abcdefghijklmnopqrstuvwxyz" for b in "0123456789"]
    entities = spark.createDataFrame([("email", n) for n in names], "kind string, same string")
    drawn = surrogates.assign(entities, b"key").collect()
    assert len({r.new for r in drawn}) == len(names) and not {r.new for r in drawn} & set(names)
    assert max(r.attempt for r in drawn) > 0
    docs = spark.createDataFrame([(i, f"mail {n} now") for i, n in enumerate(names)], "doc_id long, text string")
    texts = [r.text for r in surrogates.replace_entities(docs, b"key").collect()]
    assert sorted(texts) == sorted(f"mail {r.new} now" for r in drawn)


def test_names_without_title_and_with_another(spark):
    # Made-up people.
    texts = ["Mr John Smith called. Smith left, John's coat and the Smith-Archive stayed; a smith came.", "Dr John Miller and JOHN",
             "Frau Kim Lee", "Herr Kim Lee", "Prof Kim Lee", "Smith"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_entities(docs, b"key").orderBy("doc_id").collect()]
    john, smith = re.match(r"Mr (\w+on) (\w+) called", got[0]).groups()
    assert got[0] == f"Mr {john} {smith} called. {smith} left, {john}'s coat and the {smith}-Archive stayed; a smith came."
    assert re.fullmatch(rf"Dr {john} \w+ and {john.upper()}", got[1]) and "Miller" not in got[1]
    assert len({text.split(" ", 1)[1] for text in got[2:5]}) == 1 and "Kim" not in got[2]
    assert got[5] == "Smith"  # nothing in this text tells that it is a name


def test_national_telephone_numbers():
    # Made-up telephone numbers.
    for number in ("(614) 555-8001", "614-555-8001", "614.555.8001", "1-614-555-8001", "030 1234567", "(030) 123 45 67", "0171/1234567",
                   "01 23 45 67 89", "01.23.45.67.89", "020 7946 0958", "8 (495) 123-45-67", "912 345 678", "612 34 56 78"):
        text = f"Call {number}, or write."
        assert [(text[a:b], kind) for a, b, kind, _ in surrogates.find_entities(text)] == [(number, "phone")], number
        same = surrogates.phone_number(number)
        new = surrogates.in_form_of(number, "phone", surrogates.surrogate(b"key", "phone", same))
        assert new != number and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)
    assert surrogates.phone_number("(614) 555-8001") == surrogates.phone_number("+1 614 555 8001")
    assert surrogates.phone_number("8 (495) 123-45-67") == surrogates.phone_number("+7 495 123-45-67")
    for text in ("on 2024-01-01 12:30", "01.02.2024 12:30", "01-02-2024 1230", "costs 1,234,567.89 or 612.345.678", "0.123456789", "pages 100-200", "5 000 000"):
        assert surrogates.find_entities(text) == [], text


def test_no_documents(no_documents):
    assert surrogates.replace_entities(no_documents, b"key").isEmpty()
