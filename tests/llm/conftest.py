import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, copies int, place string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, empty, wordless and very long texts, exact copies and clashing column names."""
    rng = random.Random(5)
    syllables = {"en": ["the", "ing", "er", "on", "an"], "de": ["sch", "ein", "ung", "ü", "keit"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))

    rows = [(i, text(lang, rng.randint(5, 120)), lang, f"s{i % 3}", 7, "x")
            for i, lang in enumerate(rng.choices(["en", "de"], k=60))]
    rows += [(100 + i, rows[i][1], rows[i][2], "s1", None, None) for i in range(8)]
    rows += [(200, None, "en", "s0", 1, "x"), (201, "", None, None, 1, "x"), (202, " \n\t ", "en", None, 1, "x"),
             (203, "12 34 !!", None, "s2", 1, "x"), (204, text("en", 20_000), "en", "s2", 1, "x"), (205, "Ü", "de", "s1", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
