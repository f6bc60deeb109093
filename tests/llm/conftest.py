import random

import pytest

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "size bigint, kept string, label string, document string, copies string")


def prose(seed: int, count: int) -> str:
    """Made-up words, in sentences and lines."""
    draw = random.Random(seed)
    held = ["".join(draw.choices(["ka", "lo", "mi", "tu", "re", "sen"], k=draw.randint(1, 4))) for _ in range(count)]
    return "".join(w + (".\n" if k % 23 == 22 else ". " if k % 9 == 8 else " ") for k, w in enumerate(held)).strip()


def odd_rows() -> list[tuple]:
    """Made-up documents with nulls, empty and very long texts, near copies and repeated rows."""
    near = prose(1, 200)
    rows = [(1, near, "en", "a"), (2, near, "en", "a"), (3, near + " end", None, "b"), (4, None, None, None),
            (5, "", "en", "b"), (6, " \t\n", "en", None), (7, prose(7, 30_000), "en", "a"), (8, "é 漢字 👍 ~ <|endoftext|>", "xx", "c"),
            (None, prose(9, 50), None, "a"), (None, None, None, None), (10, prose(10, 90), "en", "c"), (10, prose(10, 90), "en", "c")]
    return [(*r, None, 5, "x", "y", "z", None) for r in rows + [(20 + k, prose(20 + k, 60), "en", "abc"[k % 3]) for k in range(20)]]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(20 + k, k % 2, int(k % 3 == 0)) for k in range(20)] + [(1, None, None), (None, 1, 0)],
                                 "doc_id bigint, quality int, toxic int")
