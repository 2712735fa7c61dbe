"""Document quality: a text classifier's evidence combined with what its site is like."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.frames import carried, inner_name, labelled_sample, restored, small_batches
from vaultwright.operators.relational import sized_side

#: ASCII classes whose shares of a text's bytes serve as features.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()?", b"!", b"#$%&*@^~", b"|<>{}[]\\/=_+", b"\n\r\t"]


def surface_features(text: bytes | None) -> list[float]:
    """Shares of character classes, word shapes and repetition, each within a bounded range."""
    text = text or b""
    words = text.split()
    size, n = max(1, len(text)), max(1, len(words))
    counts = np.bincount(np.frombuffer(text, "uint8"), minlength=256)
    lines = text.split(b"\n")
    return [*(counts[list(c)].sum() / size for c in CLASSES),
            len(set(words)) / n ** 0.75 if words else 0.0,
            sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
            min(2.0, (len(text) - n) / n / 10), len(set(lines)) / len(lines), min(1.0, np.log1p(len(words)) / 12)]


@dataclass
class SurfaceClassifier:
    """Logistic regression on standardised surface features."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.middle) / self.spread, -8, 8) @ self.weights + self.bias


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows_per_label: int = 10_000,
        penalty: float = 1e-3, rounds: int = 40) -> SurfaceClassifier:
    """Learn from about ``rows_per_label`` of ``docs`` (doc_id, text) for each label, 0 poor and 1 good, by Newton's method.

    The bias is set for the labels' shares among all labelled rows. Features are taken on the
    executors from whole texts. With fewer than two labels, every text gets even odds.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([surface_features(t) for t in texts])

    small_batches(docs.sparkSession)
    sample, shares = labelled_sample(docs.select("doc_id", F.col("text").cast("binary").alias("text")), labels, label, rows_per_label)
    size = len(surface_features(b""))
    if len(shares) < 2:
        return SurfaceClassifier(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    rows = sample.select(features("text").alias("x"), "label").toPandas()
    if rows["label"].nunique() < 2:
        return SurfaceClassifier(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    x, y = np.array(rows["x"].tolist()), rows["label"].to_numpy("float64")
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    design = np.column_stack([np.clip((x - middle) / spread, -8, 8), np.ones(len(x))])
    beta = np.zeros(size + 1)
    ridge = penalty * len(x) * np.eye(size + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-design @ beta))
        change = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - ridge @ beta)
        beta += change
        if abs(change).max() < 1e-6:
            break
    sampled = max(y.mean(), 1e-9) / max(1 - y.mean(), 1e-9)
    return SurfaceClassifier(middle, spread, beta[:-1], beta[-1] + np.log(shares[1] / shares[0] / sampled))


def with_evidence(df: DataFrame, model: SurfaceClassifier, text: str = "text") -> DataFrame:
    """``df`` with ``evidence``: the chance that the document is good, from its text alone."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        z = shared.value.logits(np.array([surface_features(t) for t in texts]).reshape(len(texts), -1))
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -12, 12))))

    return df.withColumn("evidence", evidence(F.col(text).cast("binary")))


def _prior_strength(groups: DataFrame, mean: float) -> float:
    """How many documents the parent's rate counts for, from the spread of the groups' own rates.

    Method of moments: sampling noise is taken off the spread; if nothing is
    left, the groups don't differ and the parent's rate dominates.
    """
    rate = F.col("good") / F.col("n")
    r = groups.where("n > 1").agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * (rate - F.lit(mean)) ** 2).alias("between")).first()
    if not r["n"] or r["groups"] < 2:
        return 100.0
    noise = mean * (1 - mean)
    spread = (r["between"] - r["groups"] * noise) / r["n"]
    return float(np.clip(noise / max(spread, 1e-9) - 1, 1.0, 10_000.0))


def classify_by_site(df: DataFrame, model: SurfaceClassifier, host: F.Column, path: F.Column, text: str = "text",
                     threshold: float = 0.5) -> DataFrame:
    """``df`` with ``evidence``, ``site_rate``, ``quality_score`` and ``accepted``.

    Soft counts of good documents are summed by (host, path), and by host. A
    host's posterior rate shrinks towards the global rate, a path's towards its
    host's, the more the fewer documents they have. Each document's own share is taken out of its
    site's counts before the site speaks for it. ``quality_score`` adds the
    site's log odds, relative to the global ones, to the text's. Null hosts or
    paths form a group of their own.
    """
    seen = with_evidence(carried(df, _host=F.coalesce(host.cast("string"), F.lit("")), _path=F.coalesce(path.cast("string"), F.lit(""))),
                         model, inner_name(df, text))
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("good")]
    paths = sized_side(seen.groupBy("_host", "_path").agg(*sums))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    mean = min(0.999, max(0.001, total["good"] / total["n"])) if total["n"] else 0.5
    by_host = _prior_strength(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")), mean)
    by_path = _prior_strength(paths, mean)
    sites = sized_side(paths.join(hosts, "_host").select(
        "_host", "_path", F.col("n").alias("_n"), F.col("good").alias("_good"),
        F.col("host_n").alias("_host_n"), F.col("host_good").alias("_host_good")))

    own = F.col("evidence")
    host_rate = (F.col("_host_good") - own + by_host * mean) / (F.col("_host_n") - 1 + by_host)
    site_rate = (F.col("_good") - own + by_path * host_rate) / (F.col("_n") - 1 + by_path)
    odds = lambda p: F.log(p / (1 - p))
    score = odds(own) + odds(F.least(F.greatest(F.col("site_rate"), F.lit(0.001)), F.lit(0.999))) - float(np.log(mean / (1 - mean)))
    rated = (seen.join(sites, ["_host", "_path"]).withColumn("site_rate", site_rate)
             .withColumn("quality_score", 1 / (1 + F.exp(-score))).withColumn("accepted", F.col("quality_score") >= threshold))
    return restored(rated, df, "evidence", "site_rate", "quality_score", "accepted")
