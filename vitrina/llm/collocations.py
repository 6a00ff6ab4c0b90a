"""Collocations: phrases whose words occur together far more often than apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import BASE, small_batches, stored, text_slices, word_hashes

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
#: Stands for the border of a piece; no byte of a UTF-8 text has this value.
BORDER = b"\xff"
PIECE_ENDS = b".,;:!?\n\v\f\r"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz" + BORDER * len(PIECE_ENDS))
#: Bytes of text whose phrases are counted together before they leave a task.
SLICE = 4_000_000
#: Marks of frequent phrases; a broadcast of 16 MB at any size of the corpus.
FILTER_BITS = 27


class Tokens:
    """The words of a batch of texts (lang, text) one after the other, with a border behind each piece."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        words, ends = [], []
        for text in batch["text"]:
            data = (text.as_py() or "").encode().translate(FOLDED)
            words += data.replace(BORDER, b" \xff ").split()
            words.append(BORDER)
            ends.append(len(words))
        coded = pa.array(words, pa.binary()).dictionary_encode()
        self.ids, self.words = coded.indices.to_numpy(), coded.dictionary
        sizes = np.diff(ends, prepend=0)
        langs = batch["lang"].dictionary_encode()
        self.lang, self.langs = np.repeat(langs.indices.to_numpy(), sizes), langs.dictionary
        self.is_word = self.ids != self.ids[-1]
        # Keys of each word and of the phrases that it begins, different for each language.
        of_lang = np.array([xxhash.xxh64_intdigest(x) for x in self.langs.to_pylist()], dtype=np.uint64)
        self.hashes = word_hashes(self.words.to_pylist())[self.ids]
        self.keys = _mixed(self.hashes + of_lang[self.lang])

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1 to ``LONGEST`` words: their keys by first word, and whether they lie within a piece."""
        keys, within, n = self.keys, self.is_word, len(self.ids)
        yield keys, within
        for k in range(1, min(LONGEST, n)):
            keys = np.append(_mixed(keys[: n - k] * np.uint64(BASE) + self.hashes[k:]), np.zeros(k, dtype=np.uint64))
            within = within & np.append(self.is_word[k:], np.zeros(k, dtype=bool))
            yield keys, within


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _keys(sizes: tuple[int, ...], marked: np.ndarray | None):
    """Counts of the keys of phrases of some sizes; with marks, only of those whose pairs of words have one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, SLICE):
            found, pairs, frequent = [], None, True
            for size, (keys, within) in enumerate(Tokens(b).phrases(), 1):
                if marked is not None and size > 1:
                    pairs = within & _is_marked(marked, keys) if size == 2 else pairs
                    frequent = frequent & np.append(pairs[size - 2 :], np.zeros(size - 2, dtype=bool))
                if size in sizes:
                    found.append(keys[within & frequent])
            keys, n = np.unique(np.concatenate(found or [np.zeros(0, dtype=np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return run


def frequent_keys(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap with a bit set for every phrase that occurs ``min_count`` times in its language.

    A bit may also be set for a rarer one, never the other way round.  Longer
    phrases are counted in a second pass, and only where all their pairs of
    words are frequent.
    """
    bitmap = None
    for sizes in ((1, 2), tuple(range(3, LONGEST + 1))):
        counts = texts.mapInArrow(_keys(sizes, bitmap), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
        frequent = counts.where(F.col("n") >= min_count).select(F.shiftright(place, 6).alias("at"), (place % 64).cast("int").alias("bit"))
        marks = frequent.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
        bitmap = np.zeros(2 ** (FILTER_BITS - 6), dtype=np.int64) if bitmap is None else bitmap.copy()
        bitmap[marks["at"].to_numpy()] |= marks["bits"].to_numpy()
    return bitmap


def _is_marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[place >> 6] >> (place & 63) & 1).astype(bool)


def _windows(bitmap: np.ndarray):
    """How often each window of ``LONGEST`` words stands in a batch of texts, with '' behind its last word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, SLICE):
            t = Tokens(b)
            lead = {"lang": t.lang[t.is_word]} | {name: np.full(t.is_word.sum(), t.ids[-1]) for name in WORDS}
            there = True
            for i, (name, (keys, within)) in enumerate(zip(WORDS, t.phrases())):
                there = there & (within & _is_marked(bitmap, keys))[t.is_word]
                lead[name] = np.where(there, np.append(t.ids[i:], t.ids[:i])[t.is_word], t.ids[-1])
            counts = pa.table(lead).group_by(list(lead)).aggregate([([], "count_all")])
            words = pa.array([w if w != BORDER else b"" for w in t.words.to_pylist()], pa.binary()).cast(pa.string())
            window = pc.binary_join_element_wise(*(words.take(counts[w].combine_chunks()) for w in WORDS), " ")
            columns = [t.langs.take(counts["lang"].combine_chunks()), window, counts["count_all"].combine_chunks()]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "window", "n"])

    return run


def phrase_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, n) for phrases of up to ``LONGEST`` words that occur ``min_count`` times; phrase NULL: all words.

    Only the longest windows are counted, one for each word: it and those that
    follow in its piece.  A phrase occurs where a window begins with it, so
    ROLLUP sums the windows for ever shorter beginnings.  A window ends where
    its beginning would become too rare for a phrase, which leaves few
    different windows; a word that is too rare itself has an empty one.
    """
    windows = texts.mapInArrow(_windows(frequent_keys(texts, min_count)), "lang string, window string, n long")
    windows = windows.groupBy("lang", "window").agg(F.sum("n").alias("n"))
    words = F.split("window", " ")
    windows = windows.select("lang", "n", *(words[i].alias(w) for i, w in enumerate(WORDS)))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("n")).where("lang is not null")
    last = F.coalesce(*reversed(WORDS))
    phrases = sums.where(last.isNull() | (last != "") & (F.col("n") >= min_count))
    return phrases.select("lang", F.when(last.isNotNull(), F.concat_ws(" ", *WORDS)).alias("phrase"), "n")


def collocations(
    docs: DataFrame, min_count: int = 30, most: int = 2000, absorbed: int = 80, lang: str = "lang"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` strongest phrases of 2 to 4 words.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs, A-Z lower-cased.  ``a`` is how often the phrase
    occurs (``min_count`` at least), ``l`` and ``r`` how often the two parts do
    into which a cut divides it, ``n`` the number of words in the language.
    The score, 2,000,000 * a / (l + r) without its fraction, is that of the
    cut with the lowest one (the first of equal ones): 1,000,000 if neither
    part occurs without the other.  Phrases inside a longer one with
    ``absorbed`` percent of their occurrences are left out.

    A NULL text is empty, a NULL language is ``und``.  Repeated rows count
    each.  Languages without such a phrase give no row.  Other columns of
    ``docs`` (text, ``lang``) are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), "text")
    with small_batches(docs.sparkSession, 2000):
        counts = stored(phrase_counts(texts, min_count), "collocations")
    phrases = counts.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    exact = "decimal(38,0)"

    def part(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    size = F.size("words")
    cuts = phrases.where(size > 1).withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right"))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut"))

    spans = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
            F.sequence(F.lit(1), size - k + 1), lambda at: F.array_join(F.slice("words", at, k), " ")))),
        lambda span: span != F.col("phrase"))
    inside = phrases.where(size > 2).select("lang", "n", F.explode(spans).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast(exact) * 100 < F.col("cut.a").cast(exact) * absorbed))

    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "cut.a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
