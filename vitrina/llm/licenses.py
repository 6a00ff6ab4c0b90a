"""License notices in texts, found by ordered signature rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.license_texts import TEXTS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of ASCII letters and digits and of characters beyond ASCII; gaps stand between them.
WORDS, GAPS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, wherever their words stand next to each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, title, a plain string that every such title has, short names, versions ('' for none).
FAMILIES: list[tuple[str, str, str, tuple[str, ...], tuple[str, ...]]] = [
    ("gpl", "gnu general public license", "general public", ("gpl", "gnu gpl"), ("1.0", "2.0", "3.0")),
    ("lgpl", "gnu (?:lesser|library) general public license", "general public", ("lgpl",), ("2.0", "2.1", "3.0")),
    ("agpl", "(?:gnu )?affero general public license", "affero", ("agpl", "gnu agpl"), ("1.0", "3.0")),
    ("gfdl", "gnu free documentation license", "free documentation", ("gfdl",), ("1.1", "1.2", "1.3")),
    ("apache", "apache(?: software)? license", "apache", ("apache", "asl"), ("1.0", "1.1", "2.0")),
    ("mit", "mit license", "mit license", ("mit", "expat"), ("",)),
    ("bsd", "bsd(?: style)? license", "bsd", ("bsd",), ("2-clause", "3-clause", "4-clause", "")),
    ("mpl", "mozilla public license", "mozilla", ("mpl",), ("1.0", "1.1", "2.0")),
    ("epl", "eclipse public license", "eclipse", ("epl",), ("1.0", "2.0")),
    ("eupl", "european union public licen[cs]e", "european union", ("eupl",), ("1.0", "1.1", "1.2")),
    ("cddl", "common development and distribution license", "common development", ("cddl",), ("1.0", "1.1")),
    ("cpl", "common public license", "common public", ("cpl",), ("1.0",)),
    ("osl", "open software license", "open software", ("osl",), ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic free license", "academic free", ("afl",), ("1.2", "2.0", "2.1", "3.0")),
    ("artistic", "artistic license", "artistic", ("artistic",), ("1.0", "2.0")),
    ("cc-by", "creative commons attribution", "creative", ("cc by",), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "creative commons attribution share ?alike", "creative", ("cc by sa",), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "creative commons attribution non ?commercial", "creative", ("cc by nc",), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "creative commons attribution no ?derivatives", "creative", ("cc by nd",), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", "creative", ("cc by nc sa",), ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?derivatives", "creative", ("cc by nc nd",), ("2.0", "2.5", "3.0", "4.0")),
    ("cc0", "creative commons zero", "creative", ("cc0",), ("1.0", "")),
    ("ofl", "sil open font license", "open font", ("ofl",), ("1.0", "1.1")),
    ("odbl", "open database license", "open database", ("odbl",), ("1.0", "")),
    ("odc-by", "open data commons attribution license", "open data", ("odc by",), ("1.0", "")),
    ("bsl", "boost software license", "boost", ("bsl",), ("1.0",)),
    ("busl", "business source license", "business source", ("busl",), ("1.1",)),
    ("sspl", "server side public license", "server side", ("sspl",), ("1.0", "")),
    ("psf", "python software foundation license", "python software", ("psf",), ("2.0", "")),
    ("php", "php license", "php", ("php",), ("3.0", "3.01")),
    ("ms-pl", "microsoft public license", "microsoft", ("ms pl",), ("",)),
    ("ms-rl", "microsoft reciprocal license", "microsoft", ("ms rl",), ("",)),
    ("isc", "isc license", "isc", ("isc",), ("",)),
    ("zlib", "zlib license", "zlib", ("zlib",), ("",)),
    ("unlicense", "the unlicense", "unlicense", ("unlicense",), ("",)),
    ("ecl", "educational community license", "educational", ("ecl",), ("1.0", "2.0")),
    ("upl", "universal permissive license", "permissive", ("upl",), ("1.0",)),
    ("cecill", "cecill free software license", "cecill", ("cecill",), ("1.0", "2.0", "2.1")),
]

#: Wordings of notices by title {t} or short name {s}, the most certain first, each with its certainty.
WORDINGS: list[tuple[str, float]] = [
    ("spdx license identifier {s}{v}(?: only| or later)?", 1.0),
    ("licen[cs]ed? (?:under|by) (?:the )?(?:terms of )?(?:the )?{t}{v}", 0.95),
    ("licen[cs]ed? (?:under|by) (?:the )?(?:terms of )?(?:the )?{s}(?: license)?{v}", 0.95),
    ("{t}{v}", 0.9),
    ("{s} license{v}", 0.8),
]
#: Wordings that name no license.
GENERAL: list[tuple[str, str, float]] = [
    ("public-domain", "(?:in|into|to) the public domain", 0.8),
    ("all-rights-reserved", "all rights reserved", 0.8),
]
#: Every match of a rule has one of these within a word or one of ``STARTS``, so other texts are not looked at any closer.
GATES = ("licen", "gpl", "creative", "domain", "reserved", "permission", "redistribut", "copyright", "software", "bsd")
STARTS = "(?i)(?<![a-z0-9])(?:cc" + GAPS + "by|" + "|".join((
    "afl", "altered", "apache", "artistic", "attribution", "cc0", "cddl", "consortium", "contributors", "copied", "ecl", "epl",
    "eupl", "freedom", "functionality", "gfdl", "invariant", "mpl", "mulan", "notice", "odbl", "ofl", "osl", "perl",
    "proprietary", "reproduced", "sspl", "unauthorized", "upl", "busl", "verbatim", "wtfpl")) + ")"


@dataclass(frozen=True)
class Signature:
    """A pattern over lower-case words joined by blanks, tried only on texts that have ``keyword``."""

    label: str
    keyword: str
    pattern: str
    certainty: float


def _version(version: str) -> str:
    if not version:
        return ""
    return "(?: version)? (?:v ?)?" + version.replace(".0", "(?: 0)?").replace(".", " ").replace("-", " ")


def signatures() -> list[Signature]:
    """All rules in order of priority: each wording with each name and version, titles without a version, then texts."""
    out = []
    for wording, certainty in WORDINGS:
        for label, title, part, shorts, versions in FAMILIES:
            names = [(title, part)] if "{t}" in wording else [(s, s) for s in shorts]
            for version in versions:
                for name, keyword in names:
                    pattern = wording.format(t=name, s=name, v=_version(version))
                    out.append(Signature("-".join(filter(None, [label, version])), keyword, pattern, certainty))
    out += [Signature(label, part, title, 0.6) for label, title, part, _, versions in FAMILIES if "" not in versions]
    for label, certainty, words in (line.split(" ", 2) for line in TEXTS.strip().splitlines()):
        out.append(Signature(label, words, words, float(certainty)))
    return out + [Signature(label, pattern.split(" the ")[-1], pattern, certainty) for label, pattern, certainty in GENERAL]


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(text: Column, pattern: Column) -> Column:
    """The (start, stop) word positions of all matches in ``text``, whose words have a blank on either side."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start: int, stop: int>>").alias("spans"))

    def add(done: Column, i: Column) -> Column:
        start = done["at"] + _blanks(F.get(between, i))
        inside = _blanks(F.get(found, i))
        span = F.struct(start.alias("start"), (start + inside + 1).alias("stop"))
        return F.struct((start + inside).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    numbers = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(numbers, none, add)["spans"]


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _phrase_places(text: Column, phrase: str, label: str) -> Column:
    return F.transform(
        _places(text, F.lit(_whole_words(phrase))),
        lambda p: F.struct(p["start"].alias("start"), p["stop"].alias("stop"), F.lit(label).alias("label")),
    )


def _matches(text: Column, rules: list[Signature]) -> Column:
    """Every match of every rule whose keyword ``text`` has."""
    listed = F.array(*(
        F.struct(F.lit(i).alias("priority"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                 F.lit(_whole_words(r.pattern)).alias("pattern"), F.lit(r.certainty).alias("certainty"))
        for i, r in enumerate(rules)
    ))
    tried = F.filter(listed, lambda r: F.contains(text, r["keyword"]))
    return F.flatten(F.transform(tried, lambda r: F.transform(_places(text, r["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), (-p["stop"]).alias("minus_stop"), r["priority"].alias("priority"),
        r["label"].alias("label"), r["certainty"].alias("certainty")))))


def _outermost(matches: Column) -> Column:
    """``matches`` without those that lie within another one; of equal places the rule of higher priority stays."""
    kind = "array<struct<start: int, stop: int, label: string, certainty: double>>"
    none = F.struct(F.lit(-1).alias("end"), F.array().cast(kind).alias("kept"))

    def add(done: Column, m: Column) -> Column:
        span = F.struct(m["start"].alias("start"), (-m["minus_stop"]).alias("stop"), m["label"].alias("label"),
                        m["certainty"].alias("certainty"))
        new = F.struct((-m["minus_stop"]).alias("end"), F.concat(done["kept"], F.array(span)).alias("kept"))
        return F.when(-m["minus_stop"] > done["end"], new).otherwise(done)

    return F.aggregate(F.array_sort(matches), none, add)["kept"]


def license_notices(docs: DataFrame, rules: list[Signature] | None = None) -> DataFrame:
    """(doc_id, n_words, phrases, notices) for every row of ``docs`` (doc_id, text).

    ``phrases`` lists every place of the fixed phrases (start, stop, label),
    ``notices`` the detections of the signature rules (start, stop, label,
    certainty), both in word positions from 0.  A detection within a longer one
    is dropped, and of several at one place the rule that comes first in the
    list stays.  NULL and empty texts have no words and empty lists.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    gate = F.lit(False)
    for part in GATES:
        gate = gate | F.contains(lower, F.lit(part))
    gate = gate | F.rlike(text, F.lit(STARTS))
    joined = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), GAPS, " ")), F.lit(" "))
    fixed = F.flatten(F.array(*(_phrase_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items())))
    marked = docs.select("doc_id", F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"),
                         F.when(gate, joined).otherwise(F.lit("")).alias("words"))
    return marked.select("doc_id", "n_words", fixed.alias("phrases"),
                         _outermost(_matches(F.col("words"), rules or signatures())).alias("notices"))
