import math
import random
from collections import Counter

import numpy as np

from vitrina.llm import rare_features as R
from vitrina.llm.ordered import map_with_next


def test_entropy_of_every_window():
    data = np.frombuffer(random.Random(1).randbytes(300).translate(bytes(i % 7 for i in range(256))), np.uint8)
    found = R.entropy_levels(data)
    for i in range(len(data) - R.WINDOW + 1):
        counts = Counter(data[i : i + R.WINDOW].tolist()).values()
        entropy = -sum(c / R.WINDOW * math.log2(c / R.WINDOW) for c in counts)
        assert abs(found[i] - entropy / math.log2(R.WINDOW) * (R.LEVELS - 1)) <= 0.51


def test_likeness_follows_shared_text(docs):
    rarity, rng = R.feature_rarity(docs), random.Random(2)
    a, b = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)).encode() for _ in range(2))
    half = R.likeness(R.digest(a, rarity), R.digest(a[: len(a) // 2] + b[: len(b) // 2], rarity))
    assert R.likeness(R.digest(a, rarity), R.digest(a, rarity)) == 1
    assert R.likeness(R.digest(a, rarity), R.digest(b, rarity)) < 0.1 < 0.3 < half < 0.9
    empty, short = R.digest(b"", rarity), R.digest(b"short", rarity)
    assert R.likeness(empty, empty) == 1 and R.likeness(empty, short) == 0 and R.likeness(short, short) == 1


def test_large_ids_lose_no_document(spark):
    rng = random.Random(4)
    ids = sorted(rng.randrange(-(2**63) + 1, 2**63) for _ in range(300))
    docs = spark.createDataFrame([(d, str(d)) for d in ids], "doc_id long, text string")
    found = map_with_next(docs, lambda: lambda a, b: (b,), "following string").collect()
    assert sorted(map(tuple, found)) == [(d, str(n)) for d, n in zip(ids, ids[1:] + ids[:1])]


def test_each_document_meets_the_next(docs, rows, no_docs):
    ordered = sorted(((d, t or "") for d, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = Counter((d, len(t), len(n)) for (d, t), (_, n) in zip(ordered, ordered[1:] + ordered[:1]))
    found = map_with_next(docs, lambda: lambda a, b: (len(a), len(b)), "own long, next long").collect()
    assert Counter(map(tuple, found)) == expected
    assert map_with_next(docs.where("doc_id = 1"), lambda: lambda a, b: (int(a == b),), "same long").first().same == 1
    assert map_with_next(no_docs, lambda: lambda a, b: (0,), "x long").collect() == []
