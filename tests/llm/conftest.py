import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts(count: int, seed: int = 0) -> list[str]:
    """Invented prose of two vocabularies with copies, edited copies, shared
    passages and repeated phrases."""
    rnd = random.Random(seed)
    words = [["".join(rnd.choices(letters, k=rnd.randint(2, 9))) for _ in range(300)]
             for letters in ("aeinrst", "öüßklmw")]
    passages = [" ".join(rnd.choices(own, k=40)) for own in words]
    found: list[str] = []
    for i in range(count):
        own = rnd.choices(words[i % 2], k=rnd.randint(1, 120))
        if i % 7 == 3:
            own[len(own) // 2:len(own) // 2] = [passages[i % 2]]
        if i % 11 == 5:
            own += own[:2] * 40
        text = " ".join(own).capitalize() + "."
        if i % 9 == 8:
            text = found[-2]
        if i % 9 == 7:
            text = found[-2].replace(" ", "  ", 1) + " " + own[0]
        found.append(text)
    return found


@pytest.fixture(scope="session")
def rows():
    """Documents with null, empty, blank and very long texts, null columns and repeated rows."""
    own = [(i, text, ("en", "de")[i % 2], f"s{i % 5 if i % 3 else 0}", len(text)) for i, text in enumerate(texts(150))]
    odd = [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, " \n\t ", None, "s1", 4),
           (203, "ab " * 20_000, "en", None, 60_000), (204, "x", "en", "s2", 1), (205, "!!! 123", "en", "s2", 7)]
    return own + odd


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
