import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrina.llm import quality_rules as qr


def counted(text):
    """The counts of one text, word by word and line by line."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) for j in range(8) if runs[tuple(words[i : i + 8])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_recount(docs, rows):
    found = qr.text_counts(docs).collect()
    assert Counter((r.doc_id, *r[2:]) for r in found) == Counter((d, *counted(t)) for d, t in rows)


def test_runs_do_not_cross_texts():
    ids = np.array([1, 2, 3, 4, 5, 6, 7, 8] * 2 + [9] + [1, 2, 3, 4, 5, 6, 7, 8])
    assert qr.repeated_words(ids, np.array([16, 16, 17, 25])).tolist() == [16, 0, 0, 0]
    assert qr.repeated_words(np.array([1, 1]), np.array([1, 2])).tolist() == [0, 0]
    assert qr.repeated_words(np.array([], dtype=int), np.array([0, 0])).tolist() == [0, 0]


def hosts_and_texts():
    """Invented hosts: one of mostly junk, one with a few bad pages, one with a single bad page, and rows without a host."""
    rng = random.Random(2)

    def good() -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))

    texts = [("junk.example", "short") for _ in range(180)] + [("junk.example", good()) for _ in range(20)]
    texts += [("fine.example", good()) for _ in range(300)] + [("fine.example", "short") for _ in range(30)]
    texts += [(f"small{i}.example", good()) for i in range(60)] + [("once.example", "short"), (None, good()), (None, None)]
    texts += [("shop.example", " ".join(["$9 | &"] * 30) + f" {i}") for i in range(50)] + [("shop.example", good())]
    return texts


def test_a_host_is_judged_by_most_of_its_documents(spark):
    rows = [(i, t, h, True, "x") for i, (h, t) in enumerate(hosts_and_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, kept boolean, part string")
    found = {r.doc_id: r for r in qr.judged(docs, host="site").collect()}
    assert len(found) == len(rows)
    for i, text, host, *_ in rows:
        n, *_, repeated = counted(text)
        own = n < 20 or 100 * repeated > 30 * n
        assert found[i].base_failed == own
        assert found[i].kept == (not own and host not in ("junk.example", "shop.example"))
    assert [f.rule for f in found[190].failing] == ["short"]


def test_prior_finds_the_beta_distribution_behind_the_hosts():
    rng = np.random.default_rng(4)
    n = rng.integers(5, 200, 4000).astype(float)
    k = rng.binomial(n.astype(int), rng.beta(2, 6, 4000)).astype(float)
    mean, strength = qr.beta_prior(len(n), n.sum(), (n * n).sum(), k.sum(), (k * k / n).sum())
    assert mean == pytest.approx(0.25, abs=0.01) and strength == pytest.approx(8, rel=0.1)
    assert qr.beta_prior(1, 9, 81, 3, 1) == (0.35, 20.0)


def test_empty_table(no_docs):
    assert qr.judged(no_docs).count() == 0
