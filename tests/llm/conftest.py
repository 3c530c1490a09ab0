import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n, syllables=("tor", "ven", "mi", "sal", "qu", "é", "ß")):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Invented texts: plain ones, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    plain = [sentence(rng, rng.randint(30, 160)) for _ in range(40)]
    passage = sentence(rng, 90)
    rows = list(enumerate(plain))
    rows += [(100 + i, plain[0]) for i in range(5)] + [(200 + i, plain[1] + " " + w) for i, w in enumerate(("a", "b", "A b", "c"))]
    rows += [(300 + i, f"{plain[10 + i]} {passage} {plain[20 + i]}") for i in range(6)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "one"), (404, "One"), (405, "x" * 1500), (406, "ab " * 700),
             (407, sentence(rng, 9000)), (5, plain[5]), (5, plain[5]), (6, "another text of an id that is taken"), (None, plain[7]), (None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, ("en", "de", None)[k % 3], "s0" if k % 2 else None, None) for k, (i, t) in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
