"""Text quality by naive Bayes support vectors on byte trigrams.

A text is the set of byte trigrams it holds, hashed to 65,536 indicators. Each indicator is scaled by the log ratio
of its frequency in good and in bad texts, the vector is brought to unit length, and a linear model with hinge loss
is fitted by dual coordinate descent. A logistic fit on texts left out of that training turns the margin into a score;
it also sees the text's length and its number of indicators, which tell a short text from a long one that repeats itself.
A text with hardly any indicators, down to an empty one, shows too little to be called good, and its score is lowered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from spark_features.llm.labelled import Sample, fit_logistic, labelled_sample, logistic, score_texts

INDICATORS = 1 << 16
#: Longer texts aren't in the sample; their length counts as this one.
LONGEST_TAUGHT = 1 << 15
#: The share of good texts that may have fewer indicators than it takes to be sure of a text.
SHORTEST_GOOD = 0.01


def trigrams(text: bytes) -> np.ndarray:
    """The indicators present in a text, ascending; a text of one or two bytes is padded with zero bytes."""
    if not text:
        return np.empty(0, dtype=np.int64)
    b = np.frombuffer(text.ljust(3, b"\0"), dtype=np.uint8).astype(np.uint32)
    codes = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(16)
    seen = np.zeros(INDICATORS, dtype=bool)
    seen[codes] = True
    return np.flatnonzero(seen)


def log_count_ratios(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each indicator's smoothed share among label 1 and label 0."""
    share = []
    for value in (1, 0):
        count = np.ones(INDICATORS)
        for i in np.flatnonzero(labels == value):
            count[sets[i]] += 1
        share.append(np.log(count / count.sum()))
    return (share[0] - share[1]).astype(np.float32)


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Weights of a linear hinge-loss model (the last is the bias) from sparse rows of unit length.

    Each step solves one row's dual variable exactly within [0, cost] and moves the weights by its change.
    """
    weights, dual = np.zeros(INDICATORS + 1), np.zeros(len(rows))
    sign, order = np.where(labels == 1, 1.0, -1.0), np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            gradient = sign[i] * (weights[at] @ value + weights[-1]) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), cost[i])  # 2: a row's squared length with its bias
            if new != dual[i]:
                weights[at] += (new - dual[i]) * sign[i] * value
                weights[-1] += (new - dual[i]) * sign[i]
                dual[i] = new
    return weights


@dataclass(frozen=True)
class QualityModel:
    """``enough`` is how many indicators nearly all good texts of the sample have: with fewer, the score falls towards 0."""

    ratios: np.ndarray
    weighted: np.ndarray
    bias: float
    calibration: np.ndarray
    enough: float = 0.0

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Margin, log length and log number of indicators of each text."""
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            at = trigrams(text)
            length = np.sqrt(np.square(self.ratios[at], dtype=np.float64).sum())
            margin = self.weighted[at].sum(dtype=np.float64) / length if length > 0 else 0.0
            out[i] = margin + self.bias, np.log1p(min(len(text), LONGEST_TAUGHT)), np.log1p(len(at))
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features = self.features(texts)
        fair = logistic(features @ self.calibration[:3] + self.calibration[3])
        return fair * np.minimum(np.expm1(features[:, 2]) / self.enough, 1.0) if self.enough else fair


def _row(at: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    value = ratios[at].astype(np.float64)
    length = np.sqrt(value @ value)
    return at, value / length if length > 0 else value


def fit_quality(sample: Sample) -> QualityModel:
    """Fit on four fifths of the sample and calibrate on the rest. One label alone gives a constant score."""
    sets = [trigrams(t) for t in sample.texts]
    aside = np.arange(len(sets)) % 5 == 4
    learn = np.flatnonzero(~aside)
    y = sample.labels
    if len(np.unique(y[learn])) < 2:
        aside, learn = np.ones(len(sets), dtype=bool), learn[:0]
    ratios = log_count_ratios([sets[i] for i in learn], y[learn])
    share = np.bincount(y[learn], minlength=2) / max(len(learn), 1)
    weights = dual_coordinate_descent([_row(sets[i], ratios) for i in learn], y[learn], 1 / np.maximum(share[y[learn]], 1e-3) / 2)
    model = QualityModel(ratios, (weights[:-1] * ratios).astype(np.float32), float(weights[-1]), np.zeros(4))
    if not len(y):
        return model
    held = np.flatnonzero(aside)
    calibration = fit_logistic(model.features([sample.texts[i] for i in held]), y[held], sample.weights[held], penalty=0.05)
    good = [len(sets[i]) for i in np.flatnonzero(y == 1)]
    return QualityModel(ratios, model.weighted, model.bias, calibration, float(np.quantile(good, SHORTEST_GOOD)) if good else 0.0)


def quality_scores(docs: DataFrame, labels: DataFrame, *, per_class: int = 2500, carry: list[str] | None = None, taught_by: DataFrame | None = None, score: str = "score") -> DataFrame:
    """Score every whole text of ``docs`` (columns doc_id, text) between 0 and 1; higher means good quality likelier.

    ``labels`` (doc_id, quality) teach the model, from at most ``per_class`` texts of each label, found in ``taught_by``
    (``docs`` if not given). Returns the columns
    ``carry`` (doc_id if not given) and the score under the name ``score``, one row for each row of ``docs``; NULL, empty and blank texts
    score close to 0. The sample leaves out texts over ``LONGEST_TAUGHT`` bytes; all texts are scored whole. Without any labelled text every score is 0.5.
    """
    model = fit_quality(labelled_sample(docs if taught_by is None else taught_by, labels, "quality", per_class, LONGEST_TAUGHT))
    return score_texts(docs, model, carry or ["doc_id"], score)
