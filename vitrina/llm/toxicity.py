"""Toxicity scores from averaged subword embeddings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import text_slices

WORD = re.compile(r"[^\W\d_]+")


def subwords(words: list[str], buckets: int, sizes: tuple[int, ...] = (3, 4, 5)) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of the character n-grams of ``<word>``, ordered by word for each n."""
    chars = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, found = [], []
    hashed = np.zeros(len(chars), np.uint64)
    for n in range(1, max(sizes) + 1):
        hashed = hashed[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :]
        if n in sizes and len(hashed):
            inside = owner[: len(hashed)] == owner[n - 1 :]
            mixed = hashed[inside] * np.uint64(0x9E3779B97F4A7C15)
            owners.append(owner[: len(hashed)][inside])
            found.append((mixed >> np.uint64(32)).astype(np.int64) % buckets)
    return np.concatenate([*owners, np.zeros(0, int)]), np.concatenate([*found, np.zeros(0, int)])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


@dataclass
class Model:
    """Subword vectors and a linear softmax over two classes on their average."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    passage: int

    def word_scores(self, words: list[str]) -> np.ndarray:
        """What each word adds to the margin of class 1, as the average is linear in its words."""
        owner, bucket = subwords(words, len(self.vectors))
        margins = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        counts = np.maximum(np.bincount(owner, minlength=len(words)), 1)
        return np.bincount(owner, margins[bucket], minlength=len(words)) / counts

    def margins(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest margin of any passage of each text, and the place of that passage's first word.

        A passage starts at every word that has enough words behind it; a shorter text is one passage.
        """
        starts = np.maximum(lengths - self.passage, 0) + 1
        first = np.cumsum(lengths) - lengths
        at = _ranges(first, starts)
        ends = np.minimum(at + self.passage, np.repeat(first + lengths, starts))
        total = np.concatenate([[0.0], np.cumsum(scores)])
        means = (total[ends] - total[at]) / np.maximum(ends - at, 1)
        groups = np.concatenate([[0], np.cumsum(starts)])
        best = np.array([a + int(np.argmax(means[a:b])) for a, b in zip(groups[:-1], groups[1:])])
        return means[best] + self.bias[1] - self.bias[0], at[best]


def train(texts: list[str | None], labels: list[int], passage: int = 8, dim: int = 8, buckets: int = 1 << 17,
          steps: int = 3_000, rate: float = 0.2, seed: int = 7) -> Model:
    """Fits vectors and softmax jointly by gradient steps on the passage of each text that looks most toxic.

    A text is toxic if any passage of ``passage`` words is, so a few words
    count in a long text as they do in a short one.
    """
    rng = np.random.default_rng(seed)
    model = Model(rng.normal(0, 0.1, (buckets, dim)), np.zeros((dim, 2)), np.zeros(2), passage)
    model.weights[:, 1] = rng.normal(0, 0.1, dim)
    number: dict[str, int] = {}
    docs = [np.array([number.setdefault(w, len(number)) for w in WORD.findall((t or "").lower())], np.int64) for t in texts]
    names = list(number)
    owner, bucket = subwords(names, buckets)
    order = np.argsort(owner, kind="stable")
    bucket, sizes = bucket[order], np.bincount(owner, minlength=len(names))
    begin = np.cumsum(sizes) - sizes
    lengths, flat, target = np.array([len(d) for d in docs]), np.concatenate([*docs, np.zeros(0, int)]), np.array(labels)
    first = np.cumsum(lengths) - lengths
    share = 1 / np.bincount(target, minlength=2)[target]  # both labels are drawn equally often
    share /= share.sum()
    seen = np.zeros(buckets)  # squared gradients so far: rare n-grams take larger steps
    epochs = -(-steps * 32 // max(len(docs), 1))
    for epoch in range(epochs):
        margins = model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
        scores = np.bincount(owner[order], margins[bucket], minlength=len(names)) / np.maximum(sizes, 1)
        _, at = model.margins(scores[flat], lengths)
        for batch in np.array_split(rng.choice(len(docs), len(docs), p=share), max(1, len(docs) // 32)):
            size = np.minimum(passage, first[batch] + lengths[batch] - at[batch])
            words = flat[_ranges(at[batch], size)]
            count = sizes[words]
            b = bucket[_ranges(begin[words], count)]
            r = np.repeat(np.repeat(np.arange(len(batch)), size), count)
            c = np.repeat(1 / np.maximum(count, 1) / np.repeat(np.maximum(size, 1), size), count)
            mean = np.zeros((len(batch), dim))
            np.add.at(mean, r, model.vectors[b] * c[:, None])
            logits = mean @ model.weights + model.bias
            logits -= logits.max(axis=1, keepdims=True)
            p = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
            p[np.arange(len(batch)), target[batch]] -= 1
            back = p @ model.weights.T
            step = rate * (1 - epoch / epochs)
            model.weights -= step * mean.T @ p / len(batch)
            model.bias -= step * p.mean(axis=0)
            used, place = np.unique(b, return_inverse=True)
            gradient = np.zeros((len(used), dim))
            np.add.at(gradient, place, back[r] * c[:, None])
            seen[used] += (gradient**2).mean(axis=1)
            model.vectors[used] -= step * gradient / np.sqrt(seen[used] + 1e-12)[:, None]
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int = 2_000, clean: int = 4_000) -> DataFrame:
    """(text, toxic) of at most ``toxic`` and ``clean`` labelled documents, chosen by a hash of their ids."""
    by_hash = F.xxhash64("doc_id")
    picked = None
    for label, most in ((1, toxic), (0, clean)):
        rows = labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(by_hash, "doc_id").limit(most)
        picked = rows if picked is None else picked.union(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, toxic: int = 2_000, clean: int = 4_000) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    It is fitted on the driver from a bounded sample: at most ``toxic`` and
    ``clean`` documents of either label.  Rows without a label are not used.
    Without any labelled document, the model calls every text clean.
    """
    rows = sorted(labelled_sample(docs, labels, toxic, clean).collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    model = train([r["text"] for r in rows], [r["toxic"] for r in rows]) if rows else train([None], [0])
    return model


def scored(docs: DataFrame, model: Model, capacity: int = 500_000) -> DataFrame:
    """(doc_id, score, words, passage_start) for every row of ``docs`` (doc_id, text).

    ``score`` (0 to 1) is the softmax output for the text's most toxic passage,
    ``passage_start`` that passage's first word.  NULL and empty texts and texts
    without letters get the score of an empty average.  A task remembers at
    most about ``capacity`` different words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for b in text_slices(batches):
            split = [WORD.findall((t.as_py() or "").lower()) for t in b["text"]]
            new = list({w for words in split for w in words if w not in known})
            if len(known) + len(new) > capacity:
                known.clear()
                new = list({w for words in split for w in words})
            for at in range(0, len(new), 20_000):
                part = new[at : at + 20_000]
                known.update(zip(part, model.word_scores(part).tolist()))
            lengths = np.array([len(words) for words in split])
            scores = np.fromiter((known[w] for words in split for w in words), float, int(lengths.sum()))
            margins, places = model.margins(scores, lengths)
            first = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500)))), pa.array(lengths, pa.int64()),
                 pa.array(places - first, pa.int64())],
                ["doc_id", "score", "n_words", "passage_start"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, n_words long, passage_start long")
