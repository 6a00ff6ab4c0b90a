import random
import re
from collections import Counter, defaultdict

import pytest

from vitrina.llm import collocations as co

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def recounted(rows, min_count, most=2000):
    """Every phrase of every text counted by itself."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        common = [p for p in f if len(p) > 1 and f[p] >= min_count]
        inner = {p[i : i + k] for p in common for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * f[p] >= 80 * f[p[i : i + k]]}
        found = []
        for p in set(common) - inner:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


def made_up_texts():
    """Invented texts of few words, so that phrases repeat, with odd pieces and characters."""
    rng = random.Random(8)
    words = ["New", "york", "city", "of", "the", "tea", "éa", "a", "ÿ", "日本", "x\x00", " "]
    ends = [" ", " ", " ", " ", "\t ", ", ", ".", "\n", " ! ", "\x0b"]
    texts = [
        (rng.choice(["en", "en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))))
        for _ in range(150)
    ]
    return texts + [("en", None), (None, ""), ("de", "one two one two"), ("en", "so " * 500), ("en", "New York City " * 40), *texts[:9]]


@pytest.mark.parametrize("min_count", [2, 30])
def test_equals_a_plain_count_of_all_phrases(spark, min_count):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "w", "p") for r in rows], "lang string, text string, n int, w1 string, phrase string").repartition(3)
    found = Counter(tuple(r) for r in co.collocations(docs, min_count).collect())
    assert found == Counter(recounted(rows, min_count)) and found


def test_top_phrases_only_and_another_language_column(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "site string, text string")
    found = Counter(tuple(r) for r in co.collocations(docs, 3, most=5, lang="site").collect())
    assert found == Counter(recounted(rows, 3, most=5))


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    rows = made_up_texts()
    texts = spark.createDataFrame([(lang or "und", t) for lang, t in rows], "lang string, text string")
    before = Counter(map(tuple, co.phrase_counts(texts, 5).collect()))
    monkeypatch.setattr(co, "frequent_keys", lambda *_: co.np.full(2 ** (co.FILTER_BITS - 6), -1))
    assert Counter(map(tuple, co.phrase_counts(texts, 5).collect())) == before


def test_no_rows(spark, no_docs):
    assert co.collocations(no_docs).count() == 0
    assert co.collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0
