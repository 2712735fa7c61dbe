"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.frames import carried, inner_name, restored, small_batches

UNDETERMINED = "und"
BUCKET_BITS = 13
CHUNK = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """How many character trigrams of the lower-cased text fall in each hash bucket; None without a letter.

    Anything but letters counts as a space, and spaces surround the text.
    """
    counts = None
    for at in range(0, len(text or ""), CHUNK):
        points = np.frombuffer(text[at:at + CHUNK].lower().encode("utf-32-le", "surrogatepass"), "uint32")
        letter = _letters().take(points)
        if letter.any():
            known = np.zeros(len(points) + 2, "uint32")
            np.multiply(points, letter, out=known[1:-1])
            mixed = known[:-2] * np.uint32(0x9E3779B1) + known[1:-1] * np.uint32(0x85EBCA6B) + known[2:] * np.uint32(0xC2B2AE35)
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x2C1B3C6D)
            found = np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS)
            counts = found if counts is None else counts + found
    return counts


@dataclass
class LanguageModel:
    """Log probabilities of buckets (rows) by language (columns), and of the languages."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its posterior; ``und`` and 0 for a text without letters."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        total = self.priors + counts @ self.weights
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5, held_languages: int = 256) -> LanguageModel:
    """Learn from every whole text with a language. Without such rows, every prediction is ``und``.

    Each task counts its texts' trigrams by language; only the summed counts reach the driver.
    """
    small_batches(labelled.sparkSession)
    pairs = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text <> '' AND lang IS NOT NULL")

    def listed(held: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
        for name, counts in held.items():
            buckets = np.flatnonzero(counts) if counts.any() else np.zeros(1, "int64")  # texts without letters still name a language
            yield pd.DataFrame({"lang": name, "bucket": buckets, "n": counts[buckets]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {}
        for rows in batches:
            for t, name in zip(rows["text"], rows["lang"], strict=True):
                if name not in held and len(held) == held_languages:
                    yield from listed(held)
                    held = {}
                counts, found = held.setdefault(name, np.zeros(1 << BUCKET_BITS, "int64")), trigram_counts(t)
                if found is not None:
                    counts += found
        yield from listed(held)

    sums = pairs.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(sums["lang"].unique())
    counts = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    counts[sums["bucket"], np.searchsorted(languages, sums["lang"]) if languages else []] += sums["n"]
    weights = np.log(counts / counts.sum(axis=0))
    return LanguageModel(languages, np.zeros(len(languages)), weights)


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` for each whole text."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    work = carried(df).select("*", predict(inner_name(df, text)).alias("p")).select("*", "p.*")
    return restored(work, df, "lang_pred", "score")
