"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over fixed windows of bytes; each filter's
largest response in a window is a feature, and a softmax layer turns the
features into language probabilities.  The network is trained with numpy on a
bounded sample of labelled windows and applied to all windows of every text.

A filter's response is the sum of one weight per byte and place, so it is looked
up rather than multiplied; for prediction, neighbouring bytes are looked up in
pairs.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Documents per language that the training sample holds on average at most, and windows of each.
SAMPLE_DOCS = 1500
SAMPLE_WINDOWS = 2
EPOCHS = 8
BATCH = 64
UNKNOWN = "und"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows (the last padded with zeros), and the text each belongs to."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    data = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


class Network:
    """Weights of the filters (place, byte, filter) by width, and of the softmax layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)
        self.pairs: dict[int, list[np.ndarray]] = {}

    def weights(self) -> list[np.ndarray]:
        return [*self.filters.values(), self.out, self.bias]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train_step(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy for windows ``x`` of languages ``y``."""
        features, places = [], []
        for width, weights in self.filters.items():
            response = sum(weights[j][x[:, j: WINDOW - width + 1 + j]] for j in range(width))
            best = response.argmax(axis=1)
            places.append(best)
            features.append(np.take_along_axis(response, best[:, None], axis=1)[:, 0])
        pooled = np.tanh(np.concatenate(features, axis=1))
        error = self._softmax(pooled)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ self.out.T) * (1 - pooled**2)
        gradients = []
        for k, (width, weights) in enumerate(self.filters.items()):
            part, gradient = back[:, k * FILTERS: (k + 1) * FILTERS], np.zeros_like(weights)
            for j in range(width):
                np.add.at(gradient[j], (np.take_along_axis(x, places[k] + j, axis=1), np.arange(FILTERS)), part)
            gradients.append(gradient)
        return [*gradients, pooled.T @ error, error.sum(axis=0)]

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 11) -> None:
        """Train with Adam; half of the windows are shortened, so that short texts are known too."""
        random = np.random.default_rng(seed)
        first = [np.zeros_like(w) for w in self.weights()]
        second = [np.zeros_like(w) for w in self.weights()]
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(x))
            for at in range(0, len(x), BATCH):
                rows = order[at: at + BATCH]
                length = np.where(random.random(len(rows)) < 0.5, WINDOW, random.integers(12, WINDOW, len(rows)))
                step += 1
                shown = np.where(np.arange(WINDOW) < length[:, None], x[rows], 0)
                for weight, gradient, m, v in zip(self.weights(), self.train_step(shown, y[rows]), first, second):
                    m += 0.1 * (gradient - m)
                    v += 0.001 * (gradient**2 - v)
                    weight -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        if not self.pairs:
            for width, w in self.filters.items():
                two = [(w[j][:, None] + w[j + 1][None]).reshape(-1, FILTERS) for j in range(0, width - 1, 2)]
                self.pairs[width] = two + [w[-1]] * (width % 2)
        one = np.ascontiguousarray(x.T).astype(np.intp)  # places first, so that whole rows are compared for the maximum
        two = one[:-1] * 256 + one[1:]
        features = []
        for width, tables in self.pairs.items():
            span = WINDOW - width + 1
            response = tables[0].take(two[:span], axis=0)
            for j, table in enumerate(tables[1:], 1):
                response += table.take((two if len(table) > 256 else one)[2 * j: 2 * j + span], axis=0)
            features.append(response.max(axis=0))
        return self._softmax(np.tanh(np.concatenate(features, axis=1)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each whole text: the mean over its windows, by their length."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not known or not self.languages:
            return names, scores
        x, text = windows([texts[i].encode("utf-8", "replace") for i in known])
        sums = np.zeros((len(known), len(self.languages)))
        for at in range(0, len(x), BATCH):
            part = x[at: at + BATCH]
            np.add.at(sums, text[at: at + BATCH], self.probabilities(part) * (part != 0).sum(axis=1, keepdims=True))
        sums /= np.maximum(sums.sum(axis=1, keepdims=True), 1e-12)
        for i, row in zip(known, sums):
            names[i], scores[i] = self.languages[int(row.argmax())], float(min(row.max(), 1.0))
        return names, scores


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Network:
    """Fit a network to the labelled rows of ``docs`` (null texts and labels are skipped).

    The driver gets ``SAMPLE_WINDOWS`` windows of about ``SAMPLE_DOCS`` documents per
    language, picked by a hash, however many rows there are.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(counts)
    network = Network(languages)
    if not languages:
        return network
    share = F.element_at(F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, SAMPLE_DOCS / counts[k]))]), F.col("lang"))
    place = lambda k: F.pmod(F.xxhash64(F.lit(k), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = lambda k: (place(k) * F.greatest(F.length("text") - WINDOW, F.lit(0))).cast("int") + 1
    picked = rows.where(place(0) < share).select("lang", F.explode(F.array(*[
        F.substr("text", start(k), F.lit(WINDOW)) for k in range(1, SAMPLE_WINDOWS + 1)])).alias("part"))
    sample = picked.orderBy("lang", "part").toPandas()
    x, _ = windows([t.encode("utf-8", "replace")[:WINDOW] for t in sample["part"]])
    network.fit(x, np.searchsorted(languages, sample["lang"]))
    return network


def language(network: Network, text: str = "text") -> Column:
    """Column of ``lang_pred, score`` for each whole text; ``und`` and 0 without a letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for at in range(0, len(texts), BATCH):
            found = network.predict([t if isinstance(t, str) else None for t in texts.iloc[at: at + BATCH]])
            names += found[0]
            scores += found[1]
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predicted(F.col(text))
