"""Toxicity scores from a small convolutional text classifier.

It learns from every labelled text: tasks go through their shares side by side, each from the same
parameters, and the next sweep over all texts starts from the mean of what they arrived at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm import language_id
from vaultwright.llm.frames import greatest_labels, small_batches, stored

BUCKETS = 1 << 18
PAD = BUCKETS
STEM_BYTES = 5
CHUNK = 1 << 15
#: Score at which a text counts as toxic.
DECISION = 0.7
#: Thresholds are set from counts of texts per this fraction of a logit.
STEPS_PER_LOGIT = 100

#: Letters and digits in lower case; other ASCII as spaces; the rest of UTF-8 as it is.
WORD_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() and b < 128 else 32 for b in range(128)) + bytes(range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def word_buckets(words: list[bytes]) -> np.ndarray:
    """Two hash buckets for each word: of the word and of its first bytes."""
    ids = np.empty((len(words), 2), "int64")
    ids[:, 0] = np.fromiter(map(crc32, words), "int64", len(words)) % BUCKETS
    ids[:, 1] = np.fromiter((crc32(w[:STEM_BYTES], 1) for w in words), "int64", len(words)) % BUCKETS
    return ids


def padded_buckets(text: str | None) -> np.ndarray:
    """A text's word buckets, ended by two paddings (three, if it has no words)."""
    ids = word_buckets(split_words(text))
    return np.concatenate([ids, np.full((2 if len(ids) else 3, 2), PAD)])


@dataclass
class ConvolutionalClassifier:
    """Word embeddings, filters of several widths, max pooling and a logistic output."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # width x dimensions x filters
    offsets: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0

    @classmethod
    def start(cls, seed: int, dimensions: int = 12, widths=(1, 2, 3), per_width: int = 8) -> ConvolutionalClassifier:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 1e-3, (BUCKETS + 1, dimensions)).astype("float32")  # a word never learnt says nothing
        embeddings[PAD] = 0
        return cls(embeddings, [rng.normal(0, 0.5, (w, dimensions, per_width)).astype("float32") for w in widths],
                   [np.full(per_width, 0.1, "float32") for _ in widths], rng.normal(0, 0.5, len(widths) * per_width).astype("float32"))

    def tables(self, used=slice(None)) -> list[list[np.ndarray]]:
        """Each filter row applied to each embedding once: convolving is then adding looked-up rows."""
        vectors = self.embeddings[used]
        return [[vectors @ row for row in f] for f in self.filters]

    def pooled(self, ids: np.ndarray, tables) -> tuple[np.ndarray, np.ndarray]:
        """Per filter, the greatest response over the text and where it is. Long texts are gone through in pieces."""
        best, places = [], []
        for rows, offset in zip(tables, self.offsets, strict=True):
            count, top, where = len(ids) - len(rows) + 1, np.full(len(offset), -np.inf, "float32"), np.zeros(len(offset), "int64")
            for first in range(0, count, CHUNK):
                last = min(first + CHUNK, count)
                response = sum(t[ids[first + k:last + k, 0]] + t[ids[first + k:last + k, 1]] for k, t in enumerate(rows))
                at = response.argmax(axis=0)
                found = response[at, np.arange(response.shape[1])]
                where, top = np.where(found > top, at + first, where), np.maximum(found, top)
            best.append(top + offset)
            places.append(where)
        return np.concatenate(best), np.concatenate(places)

    def _dense(self) -> list[np.ndarray]:
        return [*self.filters, *self.offsets, self.output]

    def changes(self, start: ConvolutionalClassifier) -> tuple[np.ndarray, np.ndarray]:
        """Numbered rows of parameters: the embeddings that differ from ``start``'s, then all other parameters."""
        width = self.embeddings.shape[1]
        words = np.flatnonzero((self.embeddings != start.embeddings).any(axis=1))
        rest = np.concatenate([*(p.ravel() for p in self._dense()), [self.bias]]).astype("float32")
        rest = np.pad(rest, (0, -len(rest) % width)).reshape(-1, width)
        return np.concatenate([words, len(self.embeddings) + np.arange(len(rest))]), np.concatenate([self.embeddings[words], rest])

    def replace(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Take over rows as ``changes`` numbers them, in any order."""
        word = rows < len(self.embeddings)
        self.embeddings[rows[word]] = values[word]
        rest = values[~word][np.argsort(rows[~word])].ravel()
        for p in self._dense():
            p[...], rest = rest[:p.size].reshape(p.shape), rest[p.size:]
        self.bias = float(rest[0])

    def learn(self, parts: Iterable[tuple[list[np.ndarray], np.ndarray, np.ndarray]], passes: int = 1, batch: int = 64,
              rate: float = 0.1, seed: int = 3) -> None:
        """Adagrad on logistic loss; only the words that gave a filter's greatest response get a gradient.

        Each part holds texts, their labels and weights, and is gone through ``passes`` times before the next.
        """
        rng = np.random.default_rng(seed)
        squares = {id(p): np.full(p.shape, 1e-2, "float32") for p in [self.embeddings, *self._dense()]}
        bias_square = 1e-2

        def step(parameter, gradient, at=slice(None)):
            squares[id(parameter)][at] += gradient ** 2
            parameter[at] -= rate * gradient / np.sqrt(squares[id(parameter)][at])

        for texts, labels, weights in (part for part in parts for _ in range(passes)):
            order = rng.permutation(len(texts))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                used, placed = np.unique(np.concatenate([texts[i] for i in chosen]), return_inverse=True)
                parts = np.split(placed.reshape(-1, 2), np.cumsum([len(texts[i]) for i in chosen])[:-1])
                tables = self.tables(used)
                found = [self.pooled(p, tables) for p in parts]
                values, places = np.array([f[0] for f in found]), np.array([f[1] for f in found])
                active = np.maximum(values, 0)
                error = (1 / (1 + np.exp(-(active @ self.output + self.bias))) - labels[chosen]) * weights[chosen] / len(chosen)
                back = (error[:, None] * self.output * (values > 0)).astype("float32")
                words, grads, first = [], [], 0
                for f, offset in zip(self.filters, self.offsets, strict=True):
                    width, _, n = f.shape
                    g, at = back[:, first:first + n], places[:, first:first + n]
                    change = np.zeros_like(f)
                    for k in range(width):
                        ids = np.array([texts[i][a + k] for i, a in zip(chosen, at, strict=True)])  # texts x filters x 2
                        vectors = self.embeddings[ids].sum(axis=2)
                        change[k] = np.einsum("tf,tfd->df", g, vectors)
                        words.append(ids.reshape(-1))
                        grads.append(np.repeat((g[:, :, None] * f[k].T).reshape(-1, f.shape[1]), 2, axis=0))
                    step(f, change)
                    step(offset, g.sum(axis=0))
                    first += n
                step(self.output, (error @ active).astype("float32"))
                bias_square += error.sum() ** 2
                self.bias -= rate * error.sum() / bias_square ** 0.5
                unique, where = np.unique(np.concatenate(words), return_inverse=True)
                summed = np.zeros((len(unique), self.embeddings.shape[1]), "float32")
                np.add.at(summed, where, np.concatenate(grads))
                step(self.embeddings, summed, unique)
                self.embeddings[PAD] = 0


class TextScorer(dict):
    """Logits of whole texts. Maps words to rows with what they add to each filter, worked out once.

    Rows are dropped when ``capacity`` is reached, so memory stays bounded for any vocabulary.
    """

    def __init__(self, model: ConvolutionalClassifier, capacity: int = 150_000):
        super().__init__()
        self.model, self.new = model, []
        self.table = np.concatenate([t for rows in model.tables() for t in rows], axis=1)
        self.rows = np.zeros((capacity + CHUNK, self.table.shape[1]), "float32")

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        place = self[word] = len(self)
        return place

    def responses(self, words: list[bytes]) -> np.ndarray:
        if len(self) + len(words) > len(self.rows):
            self.clear()
        places = np.fromiter(map(self.__getitem__, words), "int64", len(words))
        if self.new:
            ids = word_buckets(self.new)
            self.rows[len(self) - len(self.new):len(self)] = self.table.take(ids[:, 0], 0) + self.table.take(ids[:, 1], 0)
            self.new = []
        out = np.zeros((max(len(words), 1) + 2, self.rows.shape[1]), "float32")
        out[:len(words)] = self.rows.take(places, 0)
        return out

    def logit(self, text: str | None) -> float:
        """Pieces of a long text overlap by the widest filter; pooling takes the greatest of them all."""
        words = split_words(text)
        best = np.full(len(self.model.output), -np.inf, "float32")
        for at in range(0, max(1, len(words)), CHUNK - 2):
            found, column, first = self.responses(words[at:at + CHUNK]), 0, 0
            count = max(1, len(found) - 2)
            for f in self.model.filters:
                width, _, n = f.shape
                total = found[:count, column:column + n]
                for k in range(1, width):
                    total = total + found[k:k + count, column + k * n:column + (k + 1) * n]
                best[first:first + n] = np.maximum(best[first:first + n], total.max(axis=0))
                column, first = column + width * n, first + n
        return float(np.maximum(best + np.concatenate(self.model.offsets), 0) @ self.model.output + self.model.bias)


def best_threshold(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The logit that gives the highest F1, midway between the neighbours in ``logits``, which differ.

    ``texts`` counts the texts at each logit, and ``toxic`` the toxic ones among them.
    """
    order = np.argsort(-logits)
    hit, taken = np.cumsum(toxic[order]), np.cumsum(texts[order])
    k = int((2 * hit / (taken + hit[-1])).argmax())
    after = logits[order[k + 1]] if k + 1 < len(order) else logits[order[k]] - 2
    return float((logits[order[k]] + after) / 2)


@dataclass
class ToxicityModel:
    classifier: ConvolutionalClassifier | None
    languages: language_id.LanguageModel
    thresholds: dict[str, float]
    common: float = 0.0

    def scorer(self):
        """A function from text to score; the threshold of the text's language lands on ``DECISION``."""
        if self.classifier is None:
            return lambda text: 0.0
        texts, middle = TextScorer(self.classifier), np.log(DECISION / (1 - DECISION))

        def score(text: str | None) -> float:
            threshold = self.thresholds.get(self.languages.predict(text)[0], self.common)
            z = texts.logit(text) - threshold + middle
            return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))
        return score


def fit(docs: DataFrame, labels: DataFrame, languages: language_id.LanguageModel, label: str = "toxic",
        sweeps: int = 4, texts_per_task: int = 8000, least_per_language: int = 20) -> ToxicityModel:
    """Learn from all ``docs`` (doc_id, text) with a label of 0 or 1; both labels weigh the same in all.

    The thresholds come from the same texts: one for each predicted language with ``least_per_language``
    toxic ones, and a common one. With fewer than two labels there is nothing to learn, and every score is 0.
    """
    small_batches(docs.sparkSession)
    known = greatest_labels(labels, label)
    counts = {r["label"]: r["count"] for r in docs.select("doc_id").join(known, "doc_id").groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(None, languages, {})
    tasks = -(-sum(counts.values()) // texts_per_task)
    # One shuffle by id, for joining and so that every task sees texts of all kinds.
    spread = docs.select("doc_id", "text").repartition(tasks, "doc_id")
    texts = stored(spread.join(known.repartition(tasks, "doc_id"), "doc_id").select("text", "label"), "labelled-texts").coalesce(tasks)
    model = ConvolutionalClassifier.start(seed=1)
    for _ in range(sweeps):
        model = _swept(texts, model, counts, sweeps)
    return ToxicityModel(model, languages, *_thresholds(texts, model, languages, least_per_language))


def _swept(texts: DataFrame, model: ConvolutionalClassifier, counts: dict[int, int], sweeps: int,
           least_steps: int = 400, batch: int = 64) -> ConvolutionalClassifier:
    """``model`` after one sweep over ``texts`` (text, label): the mean of what each task learnt from its share.

    A word's embedding is the mean over the tasks that changed it. Few texts are gone through
    more often, for ``least_steps`` in all sweeps.
    """
    total, width = sum(counts.values()), model.embeddings.shape[1]
    passes = -(-least_steps * batch // (total * sweeps))
    shared, columns = texts.sparkSession.sparkContext.broadcast(model), [f"v{k}" for k in range(width)]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = deepcopy(shared.value)
        own.learn((([padded_buckets(t) for t in rows["text"]], rows["label"].to_numpy("float32"),
                    rows["label"].map({k: total / 2 / n for k, n in counts.items()}).to_numpy("float32"))
                   for rows in batches if len(rows)), passes, batch)
        changed, values = own.changes(shared.value)
        if len(changed) and own.bias != shared.value.bias:  # a task without texts has no say
            for at in range(0, len(changed), CHUNK):
                yield pd.DataFrame(values[at:at + CHUNK], columns=columns).assign(row=changed[at:at + CHUNK])

    learnt = texts.mapInPandas(learn, ", ".join([*(f"{c} float" for c in columns), "row int"]))
    mean = learnt.groupBy("row").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
    after = deepcopy(model)
    after.replace(mean["row"].to_numpy(), np.stack([mean[c].to_numpy() for c in columns], axis=1))
    shared.unpersist()
    return after


def _thresholds(texts: DataFrame, model: ConvolutionalClassifier, languages: language_id.LanguageModel,
                least_per_language: int) -> tuple[dict[str, float], float]:
    """The best threshold for each predicted language with enough toxic texts, and that for all texts."""
    shared = texts.sparkSession.sparkContext.broadcast((model, languages))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, names = TextScorer(shared.value[0]), shared.value[1]
        for rows in batches:
            logits = np.array([scorer.logit(t) for t in rows["text"]], "float64").clip(-60, 60)
            yield pd.DataFrame({"language": [names.predict(t)[0] for t in rows["text"]],
                                "step": np.round(logits * STEPS_PER_LOGIT).astype("int32"), "label": rows["label"]})

    found = texts.mapInPandas(judge, "language string, step int, label int").groupBy("language", "step").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")).toArrow().to_pandas()

    def best(rows: pd.DataFrame) -> float:
        return best_threshold(rows["step"].to_numpy() / STEPS_PER_LOGIT, rows["toxic"].to_numpy(), rows["texts"].to_numpy())

    of_language = {name: best(rows) for name, rows in found.groupby("language")
                   if rows["toxic"].sum() >= least_per_language and rows["toxic"].sum() < rows["texts"].sum()}
    return of_language, best(found.groupby("step", as_index=False)[["toxic", "texts"]].sum())


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7). Whole texts; null counts as empty."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for texts in parts:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return df.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
