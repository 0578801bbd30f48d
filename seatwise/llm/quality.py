"""Quality scores for web text, learned from trusted good documents and unlabelled ones.

No document is taken as a bad example. The classifier minimises the non-negative unbiased
risk of positive-unlabelled learning: what the unlabelled documents cost as negatives,
less the share of that cost the good documents among them account for, and never below
zero. That share needs the proportion of good documents in the unlabelled text (the class
prior), which is estimated from the scores of a first classifier.

A document is described by the form of its words, not by their letters: letter case,
digits and punctuation of single words and of neighbours, repetition and word length. The
model is therefore about how text is written, in any language.
"""

from __future__ import annotations

import re
import zlib
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.storage import read_table, text_or_empty

FORMS = 128                   # hashed word forms
PAIRS = 512                   # hashed pairs of neighbouring forms
SIZE = FORMS + PAIRS + 6
CACHED_WORDS = 300_000
_RUNS = re.compile(r"(.)\1+")


def word_form(word: str) -> int:
    """Hash of a word's form: a for lower case, A for upper case, 0 for digits, other
    characters as they are, each run written once."""
    kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return zlib.crc32(_RUNS.sub(r"\1", kinds).encode("utf-8", "replace")) % FORMS


def features(texts: list[str], known: dict[str, int]) -> np.ndarray:
    """A row per whole text; ``known`` remembers word forms between calls."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for row, text in zip(out, texts):
        words = text.split()
        n = len(words)
        if not n:
            row[-1] = 1
            continue
        different = set(words)
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in different.difference(known):
            known[w] = word_form(w)
        form = np.fromiter(map(known.__getitem__, words), np.int64, n)
        row[:FORMS] = np.bincount(form, minlength=FORMS) / n
        if n > 1:
            pair = (form[:-1] * 31 + form[1:] * 17) % PAIRS
            row[FORMS:FORMS + PAIRS] = np.bincount(pair, minlength=PAIRS) / (n - 1)
            row[-2] = sum(map(str.__eq__, words, words[1:])) / (n - 1)
        row[-3] = len(different) / n ** 0.8
        row[-4] = min(1.0, len(text) / n / 20)
        row[-5] = text.count("\n") / n
        row[-6] = 1 / n
    return np.sqrt(out)


class Risk:
    """Linear classifier fitted by gradient steps on a positive-unlabelled risk."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray):
        both = np.concatenate((good, unlabelled))
        self.mean, self.scale = both.mean(axis=0), both.std(axis=0) + 0.02
        self.good, self.unlabelled = self._standard(good), self._standard(unlabelled)
        self.weights, self.bias = np.zeros(good.shape[1], np.float32), 0.0

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8).astype(np.float32)

    def fit(self, prior: float, steps: int = 400, rate: float = 0.02, decay: float = 1e-3) -> "Risk":
        """Minimise the non-negative risk for the given share of good documents."""
        w = np.zeros(self.good.shape[1] + 1)
        first, second = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, steps + 1):
            weights, bias = w[:-1].astype(np.float32), w[-1]
            g, u = self.good @ weights + bias, self.unlabelled @ weights + bias
            p, q = 1 / (1 + np.exp(-g)), 1 / (1 + np.exp(-u))
            as_bad = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
            on_good, on_unlabelled = -prior * p / len(g), q / len(u)
            if as_bad >= 0:
                on_good = on_good + prior * (p - 1) / len(g)
            else:  # the estimate went below what any risk can be: take that part back
                on_good, on_unlabelled = -on_good, -on_unlabelled
            slope = np.append(on_good.astype(np.float32) @ self.good
                              + on_unlabelled.astype(np.float32) @ self.unlabelled,
                              on_good.sum() + on_unlabelled.sum())
            slope[:-1] += decay * w[:-1]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        self.weights, self.bias = w[:-1].astype(np.float32), float(w[-1])
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self._standard(x) @ self.weights + self.bias).astype(np.float64)))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled ones, from scores of both.

    Above any score, unlabelled documents are at least as frequent as the good ones among
    them; where no bad document scores that high, the ratio of the two is the share.
    """
    cuts = np.quantile(good, np.linspace(0.05, 0.7, 27))
    above = lambda x: 1 - np.searchsorted(np.sort(x), cuts) / len(x)
    return float(np.clip((above(unlabelled) / above(good)).min(), 0.05, 0.98))


def train(good: np.ndarray, unlabelled: np.ndarray) -> Risk:
    """A classifier for the estimated prior; the first pass only ranks documents."""
    model = Risk(good, unlabelled)
    prior = class_prior(model.fit(0.5).score(good), model.score(unlabelled))
    return model.fit(prior)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> Risk | None:
    """The classifier learned from at most ``sample_rows`` good documents and as many
    unlabelled ones, both chosen by a hash of the id. None without any good document."""
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .where(~held_out(F.col("doc_id"))))
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()

    def described(ids: DataFrame) -> np.ndarray:
        chosen = ids.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(sample_rows)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known: dict[str, int] = {}
            for b in batches:
                yield pd.DataFrame({"x": [r.tobytes() for r in features(list(b["text"]), known)]})

        found = rows.join(F.broadcast(chosen), "doc_id").select("text").mapInPandas(run, "x binary").toPandas()["x"]
        return np.frombuffer(b"".join(found), np.float32).reshape(-1, SIZE)

    good = described(rows.select("doc_id").join(trusted, "doc_id", "left_semi"))
    return train(good, described(rows.select("doc_id").distinct())) if len(good) else None


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """``docs`` rows (as struct ``doc``) with ``score``, 0 to 1, higher for better text.

    Only whole texts are scored; ids, sources and languages are no inputs. NULL texts
    count as empty, and empty texts get a score too. Without any trusted document there is
    nothing to learn and every score is 0.5.
    """
    model = fit_quality(docs, labels, sample_rows)
    rows = docs.select(F.struct("*").alias("doc"), text_or_empty().alias("text"))
    if model is None:
        return rows.select("doc", F.lit(0.5).alias("score"))
    model.good = model.unlabelled = None  # only the weights travel

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for t in texts:
            yield pd.Series(model.score(features(list(t), known)))

    return rows.select("doc", score("text").alias("score"))


def run_score_quality(spark: SparkSession, path: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from ``labels``."""
    out = score_quality(read_table(spark, path, "documents").select("doc_id", "text"),
                        read_table(spark, path, "labels"))
    return out.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
                      (F.col("score") >= 0.3).cast("int").alias("predicted"))
