import re
from collections import Counter

import pytest
import xxhash

from vitrina.llm.components import connected_components
from vitrina.llm.simhash import links_within, near_duplicate_groups


def slow_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_equal_those_of_all_pairs(docs, rows):
    prints = [slow_print(t) for _, t in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 3]
    root = roots_of(range(len(rows)), linked)
    smallest = {r: min((rows[i][0] for i in root if root[i] == r and rows[i][0] is not None), default=None) for r in root.values()}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = Counter((rows[i][0], signed[i], smallest[root[i]]) for i in root)
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == expected


@pytest.mark.parametrize("flips", [(), (0,), (63,), (0, 1), (31, 32), (1, 2, 3), (5, 40, 63), (0, 21, 42), (60, 61, 62, 63), (1, 20, 33, 50)])
def test_links_find_every_pattern_of_bits(spark, flips):
    base = 0x0F35C7A19B2E4D68
    other = base
    for f in flips:
        other ^= 1 << f
    other = other - (1 << 64) if other >> 63 else other
    found = links_within(spark.createDataFrame([(base,), (other,)], "fingerprint long").distinct()).collect()
    assert len(found) == (0 < len(flips) <= 3)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200, 202: 200}
    assert found == expected


def test_no_rows(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
