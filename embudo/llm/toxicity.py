"""Toxicity scores from a bidirectional gated recurrent network.

A text is read in overlapping windows of words. Each word enters as the sum of
its learned word and character n-gram vectors; one gated recurrent layer runs in
each direction, attention pools the states, and a logistic unit gives the
window's log-odds. A document's score weighs its strongest windows against
their number. The network is trained in numpy on a bounded sample of labelled
documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import fold, read_table

WORD = re.compile(r"\w+")
WINDOW, STRIDE = 32, 16
SLOTS = 1 << 16
"""Word and character features are hashed into this many vectors."""
WIDTH, HIDDEN = 8, 8


def features(word: str) -> list[int]:
    """Hashed features of a word: itself and its marked character 5-grams."""
    marked = f"^{word}$"
    grams = {marked[i : i + 5] for i in range(max(1, len(marked) - 4))} | {marked[:6], f"={word}"}
    return [zlib.crc32(gram.encode("utf-8", "replace")) % SLOTS for gram in grams]


def read_words(text: str | None) -> list[str]:
    """The words of a text in lower case. A word repeated at once counts once."""
    found = WORD.findall((text or "").lower())
    return [word for word, last in zip(found, ["", *found], strict=False) if word != last]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def windows(count: int) -> list[tuple[int, int]]:
    """Start and end of every window over `count` words; each word is in at
    least one, the words of long texts mostly in two."""
    starts = range(0, max(1, count - WINDOW + STRIDE), STRIDE)
    return [(start, min(start + WINDOW, count)) for start in starts]


class Network:
    """Weights, scoring and training of the network."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)

        self.p = {"E": 0.01 * weights(SLOTS, WIDTH)}
        for side in "fb":
            self.p |= {f"W{side}": weights(WIDTH, 3 * HIDDEN), f"U{side}": 0.5 * weights(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}
        self.p |= {"v": 0.1 * weights(2 * HIDDEN, 1)[:, 0], "o": weights(2 * HIDDEN, 1)[:, 0], "d": np.zeros(1, np.float32)}
        self.document = np.array([0.0, 1.0, 0.0])

    def word_vectors(self, words: list[str]) -> np.ndarray:
        """One input vector per word: the mean of its features' vectors."""
        found = [features(word) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((f for group in found for f in group), np.int64, int(sizes.sum()))
        return np.add.reduceat(self.p["E"][flat], np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None].astype(np.float32)

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Log-odds of each window. x: windows x steps x WIDTH; mask: 1 where
        there is a word."""
        count, steps = mask.shape
        states = np.zeros((steps, count, 2 * HIDDEN), np.float32)
        trace = {}
        for at, side in enumerate("fb"):
            inputs = x.reshape(-1, WIDTH) @ self.p[f"W{side}"] + self.p[f"c{side}"]
            inputs = inputs.reshape(count, steps, -1)
            h, u = np.zeros((count, HIDDEN), np.float32), self.p[f"U{side}"]
            for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
                gates = sigmoid(inputs[:, t, : 2 * HIDDEN] + h @ u[:, : 2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                n = np.tanh(inputs[:, t, 2 * HIDDEN :] + (r * h) @ u[:, 2 * HIDDEN :])
                m = mask[:, t, None]
                if keep:
                    trace[side, t] = h, z, r, n
                h = h + m * z * (n - h)
                states[t, :, at * HIDDEN : (at + 1) * HIDDEN] = h
        energy = np.where(mask.T > 0, 4 * np.tanh(states @ self.p["v"]), -1e9)
        attention = np.exp(energy - energy.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        logit = pooled @ self.p["o"] + self.p["d"][0]
        return (logit, states, attention, pooled, trace) if keep else logit

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weighted cross-entropy for the weights and for x."""
        logit, states, attention, pooled, trace = self.forward(x, mask, keep=True)
        error = ((sigmoid(logit) - y) * weight / len(y)).astype(np.float32)
        grad = {"o": pooled.T @ error, "d": np.array([error.sum()], np.float32)}
        back = error[:, None] * self.p["o"]
        inner = np.einsum("tbh,bh->tb", states, back)
        energy = attention * (inner - (attention * inner).sum(axis=0))
        squashed = np.tanh(states @ self.p["v"])
        slope = 4 * energy * (1 - squashed**2)
        grad["v"] = np.einsum("tb,tbh->h", slope, states)
        outer = attention[:, :, None] * back + slope[:, :, None] * self.p["v"]
        dx = np.zeros_like(x)
        steps = mask.shape[1]
        for at, side in enumerate("fb"):
            w, u = self.p[f"W{side}"], self.p[f"U{side}"]
            gw, gu, gc = np.zeros_like(w), np.zeros_like(u), np.zeros(3 * HIDDEN, np.float32)
            dh = np.zeros((len(y), HIDDEN), np.float32)
            for t in range(steps - 1, -1, -1) if side == "f" else range(steps):
                h, z, r, n = trace[side, t]
                dh = dh + outer[t, :, at * HIDDEN : (at + 1) * HIDDEN]
                step = mask[:, t, None] * dh
                dn = step * z * (1 - n * n)
                reset = dn @ u[:, 2 * HIDDEN :].T
                da = np.hstack([step * (n - h) * z * (1 - z), reset * h * r * (1 - r), dn])
                gu[:, : 2 * HIDDEN] += h.T @ da[:, : 2 * HIDDEN]
                gu[:, 2 * HIDDEN :] += (r * h).T @ dn
                gw += x[:, t].T @ da
                gc += da.sum(axis=0)
                dx[:, t] += da @ w.T
                dh = dh - step * z + da[:, : 2 * HIDDEN] @ u[:, : 2 * HIDDEN].T + reset * r
            grad |= {f"W{side}": gw, f"U{side}": gu, f"c{side}": gc}
        return grad, dx

    def fit(self, texts: list[str], labels: list[int], *, epochs: int = 3, batch: int = 256, rate: float = 0.01) -> None:
        """Train on whole texts labelled 0 or 1."""
        split = [read_words(text) for text in texts]
        vocabulary = {word: i for i, word in enumerate(sorted(set().union(*split)))}
        words = list(vocabulary)
        found = [np.array(features(word)) for word in words]
        self.start_from_counts(split, labels)
        signal = self.word_vectors(words)[:, 0] if words else np.empty(0)
        spans, y = [], []
        for content, label in zip(split, labels, strict=True):
            ids = [vocabulary[word] for word in content]
            own = [ids[start:end] for start, end in windows(len(ids)) if ids]
            if label:  # a toxic text is not toxic throughout: learn from its strongest third
                own = sorted(own, key=lambda part: -np.sort(signal[part])[-2:].sum())[: -(-len(own) // 3)]
            spans += own
            y += [label] * len(own)
        if not spans:
            return  # nothing to learn from
        y = np.array(y, np.float32)
        positive = max(1.0, float(y.sum()))
        weight = np.where(y > 0, np.clip((len(y) - positive) / positive, 0.2, 5.0), 1.0).astype(np.float32)
        random = np.random.default_rng(3)
        moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in self.p.items() if name != "E"}
        squares, step = np.full(SLOTS, 1e-6, np.float32), 0
        for epoch in range(epochs):
            for part in np.array_split(random.permutation(len(spans)), max(1, len(spans) // batch)):
                used, inverse = np.unique(np.concatenate([spans[i] for i in part]), return_inverse=True)
                sizes = np.array([len(spans[i]) for i in part])
                mask = (np.arange(WINDOW) < sizes[:, None]).astype(np.float32)
                x = np.zeros((len(part), WINDOW, WIDTH), np.float32)
                x[mask > 0] = self.word_vectors([words[i] for i in used])[inverse]
                grad, dx = self.gradients(x, mask, y[part], weight[part])
                step += 1
                for name, (first, second) in moments.items():
                    first += 0.1 * (grad[name] - first)
                    second += 0.01 * (grad[name] ** 2 - second)
                    scale = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.p[name] -= scale * first / (np.sqrt(second) + 1e-8)
                per_word = np.zeros((len(used), WIDTH), np.float32)
                np.add.at(per_word, inverse, dx[mask > 0])
                lengths = np.array([len(found[i]) for i in used])
                flat = np.concatenate([found[i] for i in used])
                change = np.repeat(per_word / np.sqrt(lengths)[:, None].astype(np.float32), lengths, axis=0)
                change, flat = change[self.telling[flat]], flat[self.telling[flat]]
                touched, place = np.unique(flat, return_inverse=True)
                total = np.zeros((len(touched), WIDTH), np.float32)
                np.add.at(total, place, change)
                squares[touched] += (total**2).mean(axis=1)
                self.p["E"][touched] -= 0.02 * total / np.sqrt(squares[touched])[:, None]
        self.fit_documents(split, labels)

    def start_from_counts(self, split: list[list[str]], labels: list[int]) -> None:
        """Start the first component of every feature vector at the feature's
        log-odds between the two classes, counted once per document."""
        counts, totals = np.zeros((2, SLOTS)), np.zeros(2)
        for content, label in zip(split, labels, strict=True):
            counts[label, list({f for word in set(content) for f in features(word)})] += 1
            totals[label] += 1
        share = (counts + 0.5) / (totals[:, None] + 1)
        pooled = (counts.sum(axis=0) + 1) / (totals.sum() + 2)
        spread = np.sqrt(pooled * (1 - pooled) * (1 / (totals[0] + 1) + 1 / (totals[1] + 1)))
        # Features that tell the classes apart by chance stay out: they are zero.
        self.telling = (np.abs(share[1] - share[0]) > 4 * spread) & (counts.sum(axis=0) >= 5)
        self.p["E"] *= self.telling[:, None]
        self.p["E"][:, 0] = np.clip(np.log(share[1] / share[0]), -1, 4) * self.telling

    def window_logits(self, documents: list[list[str]]) -> list[np.ndarray]:
        """Log-odds of all windows of each document, given as words."""
        words = sorted(set().union(*documents)) if documents else []
        if not words:
            return [np.empty(0, np.float32)] * len(documents)
        place = {word: i for i, word in enumerate(words)}
        vectors = np.vstack([self.word_vectors(words), np.zeros((1, WIDTH), np.float32)])
        rows, owners = [], []
        for at, content in enumerate(documents):
            ids = np.fromiter(map(place.__getitem__, content), np.int64, len(content))
            spans = windows(len(ids)) if len(ids) else []
            padded = np.full(STRIDE * len(spans) + WINDOW, len(words))
            padded[: len(ids)] = ids
            if spans:
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[:: STRIDE][: len(spans)])
            owners.append(len(spans))
        table = np.concatenate(rows)
        logits = [
            self.forward(vectors[part], (part < len(words)).astype(np.float32))
            for part in (table[i : i + 2048] for i in range(0, len(table), 2048))
        ]
        return np.split(np.concatenate(logits), np.cumsum(owners)[:-1])

    @staticmethod
    def summary(logits: np.ndarray) -> np.ndarray:
        """What a document's score rests on: its strongest windows, the mean of
        its windows and their number."""
        if not len(logits):
            return np.array([-6.0, -6.0, -6.0, 0.0])
        top = np.sort(logits)[::-1]
        return np.array([top[0], top[: max(1, len(top) // 3)].mean(), top.mean(), np.log(len(top))])

    def fit_documents(self, split: list[list[str]], labels: list[int]) -> None:
        """Logistic regression from window log-odds to the document's label."""
        x = np.array([self.summary(logits) for logits in self.window_logits(split)])
        x, y = np.hstack([x, np.ones((len(x), 1))]), np.array(labels, np.float64)
        w = np.array([0.5, 0.5, 0.0, 0.0, 0.0])
        for _ in range(30):  # Newton steps with a little shrinkage
            p = sigmoid(x @ w)
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
            w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
        self.document = w

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic."""
        split = [read_words(text) for text in texts]
        x = np.array([self.summary(logits) for logits in self.window_logits(split)])
        return sigmoid(np.hstack([x, np.ones((len(x), 1))]) @ self.document)


def learn(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 800) -> Network:
    """Train a network on at most about `per_class` documents of each class,
    drawn by a hash of the identifier. Rows without text or label are ignored.
    Without both classes the network stays untrained and scores everything low."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003.0
    wanted = [(F.col("label") == name) & (draw < per_class / count) for name, count in counts.items()]
    network = Network()
    if len(wanted) < 2:
        network.document = np.array([0.0, 0.0, 0.0, 0.0, -4.0])
        return network
    drawn = F.broadcast(known.where(wanted[0] | wanted[1]))  # about two times per_class rows
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    sample = sorted(map(tuple, texts.join(drawn, "id").select("id", "text", "label").distinct().collect()))
    network.fit([row[1] for row in sample], [row[2] for row in sample])
    return network


def toxicity(text: Column, network: Network) -> Column:
    """The probability, 0 to 1, that each whole text is toxic. Null, empty and
    wordless texts get the score of a text without any signal, close to 0."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [network.scores(batch.slice(i, 256).to_pylist()) for i in range(0, len(batch), 256)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, chosen by
    identifier, is held out from learning to measure accuracy."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    network = learn(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
