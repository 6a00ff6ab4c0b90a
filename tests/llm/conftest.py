import random

import pytest

#: Columns that the operators use themselves, to see that a table may have them too.
SCHEMA = ("doc_id long, text string, lang string, source string, score double, fingerprint string, start int, "
          "component_id long, shared string, n_words int, version int, ids string, place string")


def made_up_docs() -> list[tuple[int | None, str | None]]:
    """Invented texts: random prose, copies, near copies, shared passages, NULL, empty, odd and very long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(1, 8))) for _ in range(600)] + ["Ärger,", "niño", "été.", "日本"]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, page = prose(60), prose(300)
    texts = [prose(rng.randint(1, 200)) for _ in range(12)]
    texts += [page, page, page + " more", page.replace(" ", "\n", 3), f"{prose(30)} {passage} {prose(40)}", f"{passage}\t{prose(5)}"]
    texts += [f"{prose(20)} {passage[:-3]}", None, None, "", "  \n ", "!!! 123", "one two", "x" * 3000, "so " * 400, prose(9000), "\u00a0 a\u2003b  c"]
    return [(3 * i + 1, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, None), (4, texts[1])]


@pytest.fixture(scope="session")
def rows():
    return made_up_docs()


@pytest.fixture(scope="session")
def docs(spark, rows):
    extra = (None, "s", None, "f", 1, 7, "x", None, 2, "i", None)
    return spark.createDataFrame([(*r, *extra) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
