import numpy as np

from vitrina.llm.decontamination import contaminated, tiles

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew a purple potion"


def test_copies_reordered_and_partial_items(spark, rows, no_docs):
    words = ITEM.split()
    texts = {
        1: f"before {ITEM.upper()}! after", 2: " ".join(words[9:] + ["and", "then"] + words[:9]), 3: " ".join(words[:8]),
        4: " ".join(reversed(words)), 5: None, 6: "", 7: f"{ITEM} {ITEM}",
    }
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(10, ITEM), (11, "too short"), (12, None), (13, "so so so so so so so")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in contaminated(docs, items).collect()}
    assert found == {(1, 10): (1.0, 1), (2, 10): (1.0, 2), (7, 10): (1.0, 1)}
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items, block=1).collect()} == set(found)
    assert contaminated(docs, items.where("item_id > 10 and item_id < 13")).collect() == []
    assert contaminated(no_docs, items).collect() == []


def test_longest_tiles_come_first_and_never_overlap():
    item, doc = np.arange(20), np.concatenate([np.arange(0, 12), np.arange(8, 20), np.arange(0, 6)])
    seeds = [(i, j) for i in range(16) for j in range(26) if (item[i : i + 5] == doc[j : j + 5]).all()]
    assert sorted(tiles(item, doc, seeds, 5)) == [(0, 0, 12), (12, 16, 8)]
