"""Language identification with a string kernel."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LETTER = regex.compile(r"\p{L}")
OTHERS = regex.compile(r"[^\p{L}]+")
#: What is predicted for a text that is NULL or has no letter.
UNKNOWN = "und"


def presence(texts: list[str], size: int) -> np.ndarray:
    """Texts x ``size``: 1 where a text has an n-gram (1 to 3 letters, a blank between words) with that hash."""
    out = np.zeros((len(texts), size), dtype=np.float32)
    for row, text in zip(out, texts):
        chars = np.frombuffer(f" {OTHERS.sub(' ', text.lower())} ".encode("utf-32-le"), np.uint32)
        grams = chars
        for n in (1, 2, 3):
            if n > 1:
                grams = grams[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
            row[((grams + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - size.bit_length() + 1)] = 1
    return out


@dataclass
class Classifier:
    """Landmark texts and the ridge weights of one regression per language on the kernel with them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, grams: np.ndarray) -> np.ndarray:
        """Shared n-grams of each text and landmark, over the geometric mean of their numbers of n-grams."""
        norm = np.sqrt(np.maximum(grams.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(self.landmarks.sum(axis=1), 1))
        return grams @ self.landmarks.T / norm

    def scores(self, texts: list[str]) -> np.ndarray:
        """Texts x languages: near 1 for the text's language, near 0 for the others."""
        return self.kernel(presence(texts, self.landmarks.shape[1])) @ self.weights


def train(texts: list[str], languages: list[str], landmarks: int = 128, ridge: float = 0.1, size: int = 1 << 14) -> Classifier:
    """One-versus-rest kernel ridge regression in the Nyström space of ``landmarks`` of the texts."""
    names = sorted(set(languages))
    if not texts:
        return Classifier([UNKNOWN], np.zeros((1, size), np.float32), np.zeros((1, 1), np.float32))
    turn = {name: iter([i for i, x in enumerate(languages) if x == name]) for name in names}
    chosen: list[int] = []
    while len(chosen) < min(landmarks, len(texts)):  # the languages take turns
        chosen += [i for name in names if (i := next(turn[name], None)) is not None]
    model = Classifier(names, presence([texts[i] for i in chosen[:landmarks]], size), np.zeros(0))
    values, basis = np.linalg.eigh(model.kernel(model.landmarks).astype(float))
    kept = values > 1e-6 * values.max()
    project = basis[:, kept] / np.sqrt(values[kept])
    mapped = np.vstack([model.kernel(presence(texts[i : i + 256], size)) for i in range(0, len(texts), 256)]) @ project
    target = (np.array(languages)[:, None] == np.array(names)).astype(float)
    weight = 1 / target.sum(axis=0)[target.argmax(axis=1)]  # every language counts the same
    gram = mapped.T @ (mapped * weight[:, None]) + ridge / len(names) * 0.01 * np.eye(mapped.shape[1])
    model.weights = (project @ np.linalg.solve(gram, mapped.T @ (target * weight[:, None]))).astype(np.float32)
    return model


def fit(docs: DataFrame, per_language: int = 500, landmarks: int = 128) -> Classifier:
    """A classifier from the rows of ``docs`` (doc_id, text, lang) that have a language and a letter.

    It is fitted on the driver from a bounded sample: at most ``per_language``
    texts of each language, chosen by a hash of their ids.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id", "n")
    rows = docs.select("doc_id", "text", "lang").where("lang is not null").join(F.broadcast(picked), "doc_id").collect()
    rows = sorted((r for r in rows if LETTER.search(r["text"] or "")), key=lambda r: (r["n"], r["lang"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows], landmarks)


def predictor(model: Classifier):
    """A column function: text to struct(lang_pred, score).

    ``score`` (0 to 1) is the regression value of the predicted language; equal
    values go to the language that comes first by name.  A text that is NULL or
    has no letter is ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def classify(column: pd.Series) -> pd.DataFrame:
        texts = column.fillna("").tolist()
        scores = [model.scores(texts[i : i + 64]) for i in range(0, len(texts), 64)]
        scores = np.clip(np.concatenate([*scores, np.zeros((0, len(model.languages)))]), 0, 1)
        some = np.array([LETTER.search(t) is not None for t in texts], dtype=bool)
        names = np.where(some, np.array(model.languages, dtype=object)[scores.argmax(axis=1)], UNKNOWN)
        return pd.DataFrame({"lang_pred": names, "score": np.where(some, scores.max(axis=1), 0.0)})

    return classify


def predicted(docs: DataFrame, model: Classifier) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), by :func:`predictor`."""
    found = docs.select("doc_id", predictor(model)(F.col("text")).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")
