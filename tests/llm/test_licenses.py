import re

from vitrina.llm.licenses import PHRASES, license_notices, signatures


def test_phrases_at_every_place(spark):
    # Made-up notices.
    texts = [
        "MIT License mit license, the MIT/License", "Licensed under CC-BY 4.0", "cc\n by ccby", None, "", "GNU General Public License, version 3!",
        "limit license", "Apache\tLicense apache licenses", "ño mit license é",
    ]
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        expected = {(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                    if words[i : i + len(phrase.split())] == phrase.split()}
        assert {(p.start, p.label) for p in row.phrases} == expected and row.n_words == len(words)


def test_longer_and_earlier_rules_win(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "under the GNU Lesser General Public License v2.1 or the MIT license": ["lgpl-2.1", "mit"],
        "SPDX-License-Identifier: GPL-3.0-only": ["gpl-3.0"],
        "Licensed under CC BY-NC 4.0. All rights reserved.": ["cc-by-nc-4.0", "all-rights-reserved"],
        "nothing here": [],
    }
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [n.label for n in r.notices] for r in rows} == dict(enumerate(texts.values()))


def test_every_match_has_its_keyword():
    rules = signatures()
    assert len(rules) > 200 and all(r.keyword for r in rules)


def test_bodies_headings_and_short_names(spark):
    texts = {
        "Permission is hereby granted, free of charge, to whom it may concern": "mit",
        "# Redistribution and use in source and\n# binary forms, with or without": "bsd",
        "BSD 3-Clause License": "bsd-3-clause",
        "GPLv3": "gpl-3.0",
        "GPL-3.0": "gpl-3.0",
        "LGPLv2.1+": "lgpl-2.1",
        "GNU AGPLv3": "agpl-3.0",
        " * the Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.": "gfdl",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at": "mpl-2.0",
        "EPL-2.0": "epl-2.0",
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa-4.0",
        "CC0 1.0 Universal": "cc0-1.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "isc",
        "Altered source versions must be plainly marked as such": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "under the same terms as Perl itself": "perl",
    }
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: {n.label for n in r.notices} for r in rows} == {i: {label} for i, label in enumerate(texts.values())}


def _examples(pattern):
    """The shortest and the longest wording of a rule, by its first alternatives."""
    short = re.sub(r"\(\?:[^()]*\)\?", "", pattern)
    for text, optional in ((short, r".\?"), (pattern, r"\?")):
        text = re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", text)
        yield re.sub(optional, "", text.replace("[cs]", "c"))


def test_every_rule_matches_across_line_breaks(spark):
    texts = sorted({text for rule in signatures() for text in _examples(rule.pattern)})
    docs = spark.createDataFrame([(i, text.replace(" ", "\n")) for i, text in enumerate(texts)], "doc_id long, text string")
    spans = {texts[r.doc_id]: [(n.start, n.stop) for n in r.notices] for r in license_notices(docs).collect()}
    assert {t: s for t, s in spans.items() if s != [(0, len(t.split()))]} == {}


def test_odd_documents(docs, rows, no_docs):
    assert license_notices(docs).count() == len(rows)
    assert license_notices(no_docs).collect() == []
