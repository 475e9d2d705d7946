"""Toxic texts by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one that puts the words that mark toxic text in
front of the same ordinary text. A window that the second compresses better than the first holds toxic wording,
while ordinary wording costs the same under both. A logistic fit on texts left out of the dictionaries turns a
text's window differences into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from spark_features.llm.labelled import Sample, fit_logistic, labelled_sample, logistic, score_texts

WINDOW_WORDS = 16
ORDINARY_BYTES = 100_000
#: How many word beginnings mark toxic text, their lengths in characters, and how many toxic texts hold a frequent form.
TOXIC_STEMS, STEM_LENGTHS, FREQUENT = 40, range(3, 9), 3
#: Uses in a toxic text, times the logarithm of how much commoner they are there, below which a beginning is chance.
LEAST_WEIGHT = 0.15
_LEVEL = 9
_LONGEST_WINDOW = 4096


def windows(text: bytes) -> list[bytes]:
    """The lower-cased text in runs of ``WINDOW_WORDS`` words; runs of very long words are cut by bytes."""
    words = text.lower().split()
    out = []
    for i in range(0, len(words), WINDOW_WORDS):
        run = b" ".join(words[i : i + WINDOW_WORDS])
        out.extend(run[k : k + _LONGEST_WINDOW] for k in range(0, len(run), _LONGEST_WINDOW))
    return out


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n]


def marking_words(toxic: list[bytes], ordinary: list[bytes], limit: int = TOXIC_STEMS) -> list[bytes]:
    """Words whose first letters toxic texts use far more than ordinary ones, the strongest last.

    Inflected forms are rare one by one, so their common beginnings are counted, at several lengths in characters. Each
    different word of a text counts once: an ordinary text may hold one word with such a beginning, while toxic texts hold
    many. A beginning must stand in a fiftieth of the toxic texts, or a few copies of one text would lend it all their
    words. Of beginnings that continue each other only the strongest counts, with all its frequent forms.
    """
    words = lambda texts: (set(t.decode(errors="replace").lower().split()) for t in texts)
    toxic_words = list(words(toxic))
    texts = Counter(s for held in toxic_words for s in {s for w in held for s in _beginnings(w)})
    common = {s for s, n in texts.items() if n >= max(3, len(toxic) / 50)}
    uses = lambda sets: Counter(s for held in sets for w in held for s in _beginnings(w) if s in common)
    inside, outside = uses(toxic_words), uses(words(ordinary))
    ratio = {s: math.log((inside[s] + 0.5) / (len(toxic) + 1)) - math.log((outside[s] + 0.5) / (len(ordinary) + 1)) for s in common}
    chosen: list[str] = []
    for s in sorted((s for s in ratio if ratio[s] > 1.5), key=lambda s: (-ratio[s] * inside[s], -len(s), s)):
        if len(chosen) == limit or ratio[s] * inside[s] < LEAST_WEIGHT * len(toxic):
            break
        if not any(s.startswith(c) or c.startswith(s) for c in chosen):
            chosen.append(s)
    forms: dict[str, Counter] = {s: Counter() for s in chosen}
    for held in toxic_words:
        for w in held:
            for s in _beginnings(w):
                if s in forms:
                    forms[s][w] += 1
    listed = lambda s: [w for w, n in sorted(forms[s].items(), key=lambda x: (x[1], x[0])) if n >= FREQUENT]
    return [w.encode() for s in reversed(chosen) for w in listed(s) or [s]]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(4))

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        def make(content: bytes) -> zstandard.ZstdCompressor:
            settings = zstandard.ZstdCompressionParameters.from_level(_LEVEL, dict_size=len(content), source_size=128, write_content_size=False, write_dict_id=False)
            return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)

        return make(self.ordinary), make(self.toxic + self.ordinary)

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "calibration": self.calibration}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def features(self, text: bytes) -> tuple[float, float, float]:
        """Bytes saved by the toxic dictionary: in all windows, in the three best, and how many windows save any."""
        plain, toxic = self._compressors
        saved = sorted((len(plain.compress(w)) - len(toxic.compress(w)) for w in windows(text)), reverse=True)
        spread = math.sqrt(len(saved)) or 1.0
        return sum(saved) / spread, float(sum(saved[:3])), sum(s >= 3 for s in saved) / spread

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features = np.array([self.features(t) for t in texts]).reshape(-1, 3)
        return logistic(features @ self.calibration[:3] + self.calibration[3])


def fit_toxicity(sample: Sample) -> ToxicityModel:
    """Build the dictionaries from two thirds of the sample and calibrate on the rest."""
    y, aside = sample.labels, np.arange(len(sample.texts)) % 3 == 2
    toxic, ordinary = ([sample.texts[i] for i in np.flatnonzero(~aside & (y == k))] for k in (1, 0))
    share = max(ORDINARY_BYTES // max(len(ordinary), 1), 200)
    plain = b" ".join(b" ".join(windows(t))[:share] for t in ordinary)[:ORDINARY_BYTES]
    model = ToxicityModel(b" ".join([b"", *marking_words(toxic, ordinary), b""]), plain.ljust(8))
    held = np.flatnonzero(aside) if len(np.unique(y[aside])) == 2 else np.arange(len(y))
    if not len(held):
        return model
    features = np.array([model.features(sample.texts[i]) for i in held])
    return ToxicityModel(model.toxic, model.ordinary, fit_logistic(features, y[held], sample.weights[held], penalty=0.05))


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, per_class: int = 2000, carry: list[str] | None = None) -> DataFrame:
    """Score every whole text of ``docs`` (columns doc_id, text) between 0 and 1; higher means toxic likelier.

    ``labels`` (doc_id, toxic) teach the model, from at most ``per_class`` texts of each label. Returns the columns
    ``carry`` (doc_id if not given) and ``score``, one row for each row of ``docs``. NULL and empty texts have no
    windows and get the score of a text without toxic wording. Without any labelled text every score is 0.5.
    """
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", per_class))
    return score_texts(docs, model, carry or ["doc_id"])
