"""Score texts for quality with a factorisation machine.

Its inputs are hashed words, statistics of a text's structure and its length.
Besides a weight, every input has a short vector, and each pair of inputs
interacts by the product of their vectors.  All pairs are summed in linear
time: half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.llm.words import Words

WORD_FEATURES = 2**14
FACTORS = 4
LABELLED_TEXTS = 12_000
PASSES = 6
BATCH = 64
TEXTS_AT_ONCE = 200
STATISTICS = 10
_CLASSES = np.zeros(256, np.uint8)  # 1 upper case, 2 digit, 3 other printable ASCII, 4 line feed
_CLASSES[65:91] = 1
_CLASSES[48:58] = 2
_CLASSES[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3
_CLASSES[10] = 4


class Features:
    """Inputs of a batch of texts: for text ``i``, ``index`` and ``value`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: list[str | None]):
        words = Words(texts)
        n = len(texts)
        owner = np.repeat(np.arange(n), np.diff(words.offsets))
        slot = owner * WORD_FEATURES + (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
        slot, count = np.unique(slot, return_counts=True)
        own = slot // WORD_FEATURES
        value = np.log1p(count)
        value /= np.sqrt(np.bincount(own, value**2, minlength=n))[own]
        stats = self._statistics(texts, words, owner, np.bincount(own, minlength=n))
        order = np.argsort(np.concatenate([own, np.repeat(np.arange(n), STATISTICS)]), kind="stable")
        self.index = np.concatenate([slot % WORD_FEATURES, np.tile(np.arange(STATISTICS) + WORD_FEATURES, n)])[order].astype(np.int32)
        self.value = np.concatenate([value, stats.ravel()])[order].astype(np.float32)
        self.offsets = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=n) + STATISTICS)])

    @staticmethod
    def _statistics(texts, words: Words, owner: np.ndarray, distinct: np.ndarray) -> np.ndarray:
        """Shares and logarithms, all about 0 to 1; zeros for an empty text."""
        n = len(texts)
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = _CLASSES[np.frombuffer(b"".join(raw) + b" ", np.uint8)]
        size = np.array([len(r) for r in raw])
        whose = np.repeat(np.arange(n), size)
        kinds = np.bincount(whose * 5 + data[: size.sum()], minlength=5 * n).reshape(n, 5)
        count = np.diff(words.offsets)
        letters = np.bincount(owner, words.stops - words.starts, minlength=n)
        same = np.zeros(len(owner), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        tail = words.data[words.stops - 1]
        marked = _CLASSES[tail] == 3
        per = lambda part, whole: part / np.maximum(whole, 1)
        return np.column_stack([
            per(kinds[:, 1], size), per(kinds[:, 2], size), per(kinds[:, 3], size), per(kinds[:, 4] * 10, count),
            per(distinct, count), per(np.bincount(owner, same, minlength=n), count),
            per(np.bincount(owner, marked, minlength=n), count), per(letters, count * 20), np.log1p(count) / 10, np.log1p(size) / 12,
        ])


class FactorisationMachine:
    """Weights ``w`` and factors ``v`` of every input, and the intercept ``b``."""

    def __init__(self, seed: int = 7):
        inputs = WORD_FEATURES + STATISTICS
        self.b, self.w = 0.0, np.zeros(inputs, np.float32)
        self.v = np.random.default_rng(seed).normal(0, 0.05, (inputs, FACTORS)).astype(np.float32)

    @classmethod
    def of(cls, b: float, w: np.ndarray, v: np.ndarray) -> "FactorisationMachine":
        """The model with these parameters."""
        model = cls.__new__(cls)
        model.b, model.w, model.v = b, w, v
        return model

    def _sums(self, index, value, offsets):
        vx = self.v[index] * value[:, None]
        total = np.add.reduceat(vx, offsets[:-1])
        pairs = (total**2 - np.add.reduceat(vx**2, offsets[:-1])).sum(axis=1) / 2
        return self.b + np.add.reduceat(self.w[index] * value, offsets[:-1]) + pairs, vx, total

    def probability(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x.index, x.value, x.offsets)[0].astype(np.float64), -30, 30)))

    def fit(self, parts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = PASSES, rate: float = 0.05,
            decay: float = 1e-5, seed: int = 7) -> "FactorisationMachine":
        """Logistic loss, by AdaGrad steps over shuffled batches."""
        rng = np.random.default_rng(seed)
        past_b, past_w, past_v = 1e-8, np.full_like(self.w, 1e-8), np.full_like(self.v, 1e-8)
        for _ in range(passes):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), BATCH):
                rows = order[at : at + BATCH]
                index, value = (np.concatenate([parts[r][j] for r in rows]) for j in (0, 1))
                sizes = np.array([len(parts[r][0]) for r in rows])
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                score, vx, total = self._sums(index, value, offsets)
                error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) / len(rows)
                each = np.repeat(error, sizes).astype(np.float32) * value
                used, place = np.unique(index, return_inverse=True)
                by_w = np.bincount(place, each) + decay * self.w[used]
                slope = each[:, None] * (np.repeat(total, sizes, axis=0) - vx)
                by_v = np.column_stack([np.bincount(place, slope[:, f]) for f in range(FACTORS)]) + decay * self.v[used]
                past_b += error.sum() ** 2
                past_w[used] += by_w**2
                past_v[used] += by_v**2
                self.b -= rate * error.sum() / np.sqrt(past_b)
                self.w[used] -= rate * by_w / np.sqrt(past_w[used])
                self.v[used] -= rate * by_v / np.sqrt(past_v[used])
        return self


def fit_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                      most: int = LABELLED_TEXTS) -> FactorisationMachine | None:
    """Fit to at most ``most`` labelled texts, those of the least text hashes; None without any label.

    Rows with a null label are left out.  The inputs are computed in tasks; only
    those of the bounded sample come to the driver.
    """

    def inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                x = Features(part["text"].tolist())
                spans = list(zip(x.offsets, x.offsets[1:]))
                yield pd.DataFrame({
                    "label": part["label"].to_numpy(),
                    "index": [x.index[a:b].tobytes() for a, b in spans], "value": [x.value[a:b].tobytes() for a, b in spans],
                })

    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    count = rows.count()
    if not count:
        return None
    # Hashes are even, so this keeps about ``most`` rows, with no sort of whole texts.
    kept = rows.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2**40)) < int(min(1.0, most / count) * 2**40))
    found = kept.mapInPandas(inputs, "label double, index binary, value binary")
    # Copies of one text share its hash, and may be more than asked for.
    found = found.orderBy(F.xxhash64("index", "value"), "label").limit(most).collect()
    found.sort(key=lambda r: (r["label"], r["index"], r["value"]))  # the same model whatever the order of rows
    parts = [(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32)) for r in found]
    return FactorisationMachine().fit(parts, np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, model: FactorisationMachine | None, text_col: str = "text", to: str = "score") -> DataFrame:
    """Add each whole text's probability of good quality; a null text counts as empty.

    Without a model, every score is 1, so that nothing is rejected.  All rows and
    columns stay; a column named ``to`` is replaced.
    """
    if model is None:
        return docs.withColumn(to, F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast((model.b, model.w, model.v))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = FactorisationMachine.of(*shared.value)
        for texts in batches:
            parts = [machine.probability(Features(texts[at : at + TEXTS_AT_ONCE].tolist())) for at in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(to, score(F.col(text_col)))
