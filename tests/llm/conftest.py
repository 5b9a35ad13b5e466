import os
import random

import pytest

# Python workers import the package from here, whatever folder the tests are started in.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, _id int"


def made_up_texts(n: int = 60) -> list[str | None]:
    """Texts invented for the tests: prose, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(20, 200))) for _ in range(n)]
    for i in range(0, n, 3):  # near copies with a few words changed
        own = texts[i].split()
        for _ in range(i % 5):
            own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own).upper() if i % 2 else "\n".join(own))
    shared = " ".join(rng.choices(words, k=60))
    texts += [f"{texts[i]} {shared} {texts[i + 1]}" for i in range(5)]
    texts += [texts[0], texts[0], None, None, "", " \t\n", "a", "a b", "A B", "a b c", "x " * 500, "Don't stop\x00, it's 12² «ok»  now", "y" * 50_000]
    return texts


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with columns whose names the operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", 0, "other", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3, "doc_id").cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
