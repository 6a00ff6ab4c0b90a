from collections import Counter

from vitrina.llm.substring_dedup import without_repeats


def slow(rows, window):
    windows = {}
    split = [(d, (t or "").encode().split()) for d, t in rows]
    for doc, words in split:
        for i in range(len(words) - window + 1):
            if doc is not None:
                key = tuple(words[i : i + window])
                windows[key] = min(doc, windows.get(key, doc))
    out = []
    for (doc, words), (_, text) in zip(split, rows):
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and windows[tuple(words[i : i + window])] < doc:
                gone |= set(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc, kept if gone else text, len(words), len(gone)))
    return Counter(out)


def test_equals_comparison_of_all_windows(docs, rows):
    for window, seed in ((50, 25), (12, 5)):
        found = without_repeats(docs, window, seed, "total", "removed").select("doc_id", "text", "total", "removed")
        assert Counter(map(tuple, found.collect())) == slow(rows, window)


def test_keeps_other_columns(docs, no_docs):
    found = without_repeats(docs, n_words="total", n_removed="removed")
    assert found.columns == [*docs.columns, "total", "removed"]
    assert without_repeats(no_docs, n_words="total", n_removed="removed").collect() == []
