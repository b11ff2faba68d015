"""A text quality classifier learned from trusted good texts and unlabelled ones.

No bad examples are needed.  A logistic model minimises the non-negative unbiased risk: the
loss on good texts weighed by the class prior, plus the loss of calling unlabelled texts bad
less the part that good texts among them account for, which is never let below zero.  The
prior, the share of good texts among the unlabelled, is estimated from the same two samples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many texts of either kind are fitted on, picked by a hash of their ids.
FIT_TEXTS = 15_000
STEPS, RATE, DECAY = 600, 0.05, 1e-3
#: Chance that the class prior's confidence bound is wrong.
PRIOR_RISK = 0.1

CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>{}[]\\^~=_+@", "!?", ".,;:", "\n")


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(CLASSES)))
    for k, chars in enumerate(CLASSES):
        table[[ord(c) for c in chars], k] = 1
    return table


CLASS_TABLE = _class_table()


def features(text: str | None) -> np.ndarray:
    """Shares of character classes, word lengths and repetition over the whole text."""
    raw = (text or "").encode()
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(raw, "u1"), minlength=256) @ CLASS_TABLE
    most = Counter(words).most_common(1)[0][1] if words else 0
    pairs = len(set(zip(words, words[1:], strict=False)))
    shares = [
        *(counts / max(1, len(raw))),
        min(1, sum(map(len, words)) / n / 20),
        1 - len(set(words)) / n,
        1 - pairs / max(1, len(words) - 1) if len(words) > 1 else 0,
        most / n if len(words) >= 10 else 0,
        1 - len(set(lines)) / len(lines),
        float(not words),
    ]
    shares = np.array(shares)
    return np.concatenate([shares, np.sqrt(shares), [np.log1p(n) / 10]])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return _sigmoid(z @ self.weights[:-1] + self.weights[-1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(p: np.ndarray, u: np.ndarray, prior: float) -> np.ndarray:
    """Minimise the non-negative risk with the logistic loss, by Adam on full batches."""
    w = np.zeros(p.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        bad_risk = -np.log(1 - su + 1e-12).mean() + prior * np.log(1 - sp + 1e-12).mean()
        grad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        if bad_risk >= 0:
            grad = grad + prior * (p.T @ (sp - 1)) / len(p)
        else:  # overfitted: climb back
            grad = -grad
        grad[:-1] += DECAY * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The ratio of unlabelled to good texts above the score where its upper confidence bound is least.

    Without the bound, chance in small samples would pull the least ratio, and all scores, down.
    """
    cuts = np.quantile(good, np.linspace(0, 0.9, 19))
    p, u = (np.array([(x >= c).mean() for c in cuts]) for x in (good, unlabelled))
    slack = sum(np.sqrt(np.log(4 / PRIOR_RISK) / 2 / len(x)) for x in (good, unlabelled))
    return float(np.clip((u / p)[np.argmin((u + slack) / p)], 0.05, 0.98))


def fit_features(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-6
    p, u = (np.c_[np.clip((x - mean) / scale, -8, 8), np.ones(len(x))] for x in (good, unlabelled))
    first = _descend(p, u, 0.5)
    prior = estimate_prior(p @ first, u @ first)
    return QualityModel(mean, scale, _descend(p, u, prior), prior)


def fit_quality(docs: DataFrame, good_ids: DataFrame, fit_texts: int = FIT_TEXTS) -> QualityModel | None:
    """Fit on ``docs`` (doc_id, text); ``good_ids`` (doc_id) names trusted good ones.

    At most ``fit_texts`` good and ``fit_texts`` other texts are used.  None without good texts.
    """

    def sampled(ids: DataFrame) -> np.ndarray:
        chosen = ids.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_texts)
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(vectors, "x array<double>")
        return np.array([r["x"] for r in rows.toLocalIterator()])

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(t) for t in batch["text"]]})

    good = sampled(good_ids)
    return fit_features(good, sampled(docs)) if len(good) else None


def score_quality(docs: DataFrame, model: QualityModel | None, column: str = "score") -> DataFrame:
    """``docs`` with how likely each whole text is good, 0 to 1, as ``column``, which replaces one of that name.

    A missing text is scored as an empty one.  Without a model every text scores 1.
    """
    if model is None:
        return docs.withColumn(column, F.lit(1.0))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(len(texts), -1)))

    return docs.withColumn(column, score("text"))
