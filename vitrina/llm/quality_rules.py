"""Quality rules for texts, with a verdict on each host from how often its documents fail."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import stored, text_slices

SPACE, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
#: Words in a run that counts as repeated.
RUN = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Parts into which the documents of one host are dealt when they get its verdict.
SALTS = 64

#: A document that fails one of these conditions goes, whatever its host.
OWN_RULES = {"short": "n_words < 20", "repetitive": "100 * n_repeat_words > 30 * n_words"}
#: These tell of a host only, by the share of its documents that fail them.
HOST_RULES = OWN_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars not between 3 * n_words and 12 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


def repeated_words(ids: np.ndarray, ends: np.ndarray, run: int = RUN) -> np.ndarray:
    """Per text, the words in runs of ``run`` words (a power of two) that stand in it twice or more.

    ``ids`` numbers the different words of all texts, ``ends`` is where each
    text ends.  Runs are compared exactly: a run of 2n words is the pair of the
    numbers of its halves, numbered anew.
    """
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    same, width = ids.astype(np.int64), 1
    while width < run and len(same) > width:
        same = np.unique(same[:-width] * (same.max() + 1) + same[width:], return_inverse=True)[1]
        width *= 2
    if width < run or not len(same):
        return np.zeros(len(ends), dtype=np.int64)
    starts = np.flatnonzero(text[: len(same)] == text[run - 1 :])
    keys, count = np.unique(same[starts] * len(ends) + text[starts], return_inverse=True, return_counts=True)[1:]
    covered = np.zeros(len(ids) + 1, dtype=np.int64)
    twice = starts[count[keys] > 1]
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + run, -1)
    return np.bincount(text[np.cumsum(covered[:-1]) > 0], minlength=len(ends))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in text_slices(batches):
        words, ends, rows = [], [], []
        for text in b["text"]:
            text = text.as_py() or ""
            data = text.encode()
            before = len(words)
            words += data.split()
            ends.append(len(words))
            lines = [line for line in data.split(b"\n") if line and not line.isspace()]
            chars = len(text) - sum(map(text.count, SPACE))
            rows.append((len(words) - before, chars, sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines))))
        ids = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
        counts = [*np.array(rows, dtype=np.int64).T, repeated_words(ids, np.array(ends))]
        yield pa.RecordBatch.from_arrays([b["doc_id"], b["host"], *map(pa.array, counts)], ["doc_id", "host", *COUNTS])


def text_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) for every row of ``docs``."""
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    return rows.mapInArrow(_counted, f"doc_id long, host string, {', '.join(f'{c} long' for c in COUNTS)}")


def beta_prior(hosts: int, n: float, nn: float, k: float, kk_n: float, fallback: float = 20.0) -> tuple[float, float]:
    """Mean and strength (a + b) of the beta distribution of the hosts' failure rates.

    From sums over hosts with ``n`` documents and ``k`` failures: of n, n * n, k
    and k * k / n.  The strength follows from the variance between hosts beyond
    that within them; where hosts can't tell, it is ``fallback``.
    """
    mean = (k + 0.5) / (n + 1)
    if hosts < 2 or n <= hosts:
        return mean, fallback
    between = (kk_n - k * k / n) / (hosts - 1)
    within = (k - kk_n) / (n - hosts)
    size = (n - nn / n) / (hosts - 1)
    total = between + (size - 1) * within
    if total <= 0:
        return mean, fallback
    alike = min(max((between - within) / total, 1e-4), 0.99)
    return mean, 1 / alike - 1


def host_verdicts(counts: DataFrame, rules: dict[str, str], most: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """(host, n_docs, failing array<struct<rule, rate>>): the rules that too many documents of each host fail.

    ``rate`` is the posterior mean of the host's failure rate: its own share,
    drawn towards the mean of all hosts as strongly as they are alike.  A rule
    counts against a host if even ``deviations`` standard deviations below
    that mean the rate is above ``most``, so a few bad documents condemn none.
    Only one row of sums reaches the driver.
    """
    failed = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in rules.items()]
    hosts = stored(counts.where("host is not null").groupBy("host").agg(F.count("*").alias("n_docs"), *failed), "quality")
    n = F.col("n_docs").cast("double")
    sums = hosts.agg(
        F.count("*").alias("hosts"), F.coalesce(F.sum(n), F.lit(0.0)).alias("n"), F.coalesce(F.sum(n * n), F.lit(0.0)).alias("nn"),
        *(F.coalesce(F.sum(F.col(r).cast("double")), F.lit(0.0)).alias(f"k_{r}") for r in rules),
        *(F.coalesce(F.sum(F.col(r).cast("double") ** 2 / n), F.lit(0.0)).alias(f"kk_{r}") for r in rules),
    ).first()
    found = []
    for r in rules:
        mean, strength = beta_prior(sums["hosts"], sums["n"], sums["nn"], sums[f"k_{r}"], sums[f"kk_{r}"])
        rate = (F.col(r) + mean * strength) / (n + strength)
        bound = rate - deviations * F.sqrt(rate * (1 - rate) / (n + strength + 1))
        found.append(F.when(bound > most, F.struct(F.lit(r).alias("rule"), rate.alias("rate"))))
    return hosts.select("host", "n_docs", F.array_compact(F.array(*found)).alias("failing"))


def judged(docs: DataFrame, host: str = "source", most: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """doc_id, the counts, ``base_failed``, ``failing`` and ``kept`` for every row of ``docs`` (doc_id, text, ``host``).

    A document is dropped if it fails one of its own rules (``base_failed``) or
    if its host does by :func:`host_verdicts` (``failing`` names those rules).
    Words are runs of other characters than ASCII white space, lines are cut at
    line feeds, and lines without a word don't count.

    A NULL text is empty and fails.  A document without a host is judged by its
    own rules only.  Repeated rows count and are returned each.  Further
    columns are not read.
    """
    counts = stored(text_counts(docs, host), "quality")
    bad = host_verdicts(counts, HOST_RULES, most, deviations).where(F.size("failing") > 0)
    bad = bad.select(F.col("host"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part"), "failing")
    dealt = counts.withColumn("part", F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(SALTS)).cast("int"))
    own = F.expr(" or ".join(OWN_RULES.values()))
    return dealt.join(bad, ["host", "part"], "left").select(
        "doc_id", *COUNTS, own.alias("base_failed"), (~own & F.col("failing").isNull()).alias("kept"), "host", "failing"
    )
