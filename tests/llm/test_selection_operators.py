"""Importance resampling, credential scans and hard negatives against plain versions.

All rows, credentials included, are made up for the tests.
"""

import hashlib
import math
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultwright.llm import credential_scan, hard_negatives, importance_resampling
from vaultwright.llm.frames import placed, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [None, "", " .,", "One, two THREE", "É é-É one", "one one", "日本語 text", "two three four five", "two three four five", "z " * 30_000]


def runs(text: str | None, longest: int) -> list[bytes]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


# ---------------------------------------------------------------- importance resampling


@pytest.mark.parametrize("longest", [1, 3])
def test_features_are_all_runs_of_words(longest):
    for text in TEXTS:
        assert list(importance_resampling.features((text or "").encode(), longest)) == runs(text, longest)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_the_plain_formula(spark, longest):
    source = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(None, "one two three"), (3, "two three"), (3, "two three")]
    target = ["two three", "three four five", None]
    buckets, least, percent = 50, 2, 40
    found = importance_resampling.resample(
        spark.createDataFrame([(i, t, 1) for i, t in source], "doc_id long, text string, weight int"),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, least_words=least, longest=longest, buckets=buckets).collect()

    count = lambda texts: np.bincount([crc32(f) % buckets for t in texts for f in runs(t, longest)], minlength=buckets).tolist()
    s, t = count(x for _, x in source), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    expected = []
    for i, text in source:
        h = int(hashlib.sha256((f"2024:{i}" if i is not None else "2024").encode()).hexdigest()[:8], 16)
        weight = sum(gain[crc32(f) % buckets] for f in runs(text, longest))
        expected.append((i, len(runs(text, longest)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(runs(text, 1)) >= least))
    assert sorted(map(str, ((r.doc_id, r.n_features, r.weight, r.score) for r in found))) == sorted(str(e[:4]) for e in expected)
    eligible = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] is not None, e[0]))
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(eligible) * percent // 100 + 1))
    assert [(r.doc_id, r.score) for r in drawn] == [(e[0], e[3]) for e in eligible[:len(drawn)]]


def test_nothing_is_drawn_from_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance_resampling.resample(empty, empty).count() == 0


def test_places_are_gapless_with_many_equal_rows(spark):
    rows = stored(spark.range(3000).select((F.col("id") % 7).alias("v"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("w")), "rows")
    found = placed(rows, F.desc("v"), F.col("w")).orderBy("place").collect()
    assert [r["place"] for r in found] == list(range(3000))
    assert [r["v"] for r in found] == sorted((r["v"] for r in found), reverse=True)


# ---------------------------------------------------------------- credentials

RANDOM = "q7RtY2mN8xKp4WvZ1sBd6Hf3"


def kinds(text: str | None, reach: int = 200) -> list[str]:
    return [kind for kind, _, _ in credential_scan.credential_spans(text, reach)]


def test_strong_kinds_stand_alone():
    assert kinds("Password: 'abc123' token=12345 x") == ["assign"]
    assert kinds("AKIA" + "A1" * 8 + " AKIA123") == ["access"]
    assert kinds("é " + "0a" * 12 + " " + "0a" * 11) == ["hex"]
    assert credential_scan.credential_spans("é🙂 api-key apikey = abcdef") == [("assign", 11, 26)]
    # The short value is passed over together with the name inside it.
    assert kinds("secret=token: abcdefgh") == []


def test_weak_kinds_need_their_counterparts():
    login, endpoint = "user: ann.lee", "https://db.example.com/x"
    assert kinds(RANDOM) == kinds(login) == kinds(endpoint) == kinds(f"{endpoint} {login}") == kinds(f"{endpoint} {RANDOM}") == []
    assert kinds(f"{login} {RANDOM}") == ["login", "random"]
    assert kinds(f"{endpoint} {login} password=hunter22") == ["endpoint", "login", "assign"]
    assert kinds(f"{login} {'and ' * 60}{RANDOM}") == kinds(f"{login}\n \n{RANDOM}") == []
    assert kinds(f"{login} {'and ' * 60}{RANDOM}", reach=500) == ["login", "random"]


def test_weak_parts_inside_stronger_ones_are_left_out():
    assert kinds(f"login=bob99 token={RANDOM}") == ["login", "assign"]


def test_linked_parts_equal_a_comparison_of_all_pairs():
    """Without blank lines, a weak part is reported if each role it needs begins within reach."""
    pieces = ["user=ann1", RANDOM, "https://h.example", "secret=abcdef1", "AKIA" + "Z9" * 8, "words " * 6, "more"]
    needs = {p.kind: p.needs for p in credential_scan.WEAK}
    role = {p.kind: p.role for p in credential_scan.STRONG + credential_scan.WEAK}
    for seed in range(200):
        text = " ".join(np.random.default_rng(seed).choice(pieces, 12))
        everything = credential_scan.credential_spans(text + " user=zed9 AKIA" + "Q8" * 8 + " secret=zzzzzz9", 10 ** 6)[:-3]
        expected = [(k, a, b) for k, a, b in everything if all(
            any(role[o] == r and a - 40 <= c < min(b + 40, len(text)) for o, c, _ in everything) for r in needs.get(k, ()))]
        assert credential_scan.credential_spans(text, 40) == [s for s in expected if s[1] < len(text)]


def test_credentials_of_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 2), (1, "", 2), (2, "x " * 50_000 + "token=abcdef", 3)]
    found = credential_scan.find_credentials(spark.createDataFrame(rows, "doc_id long, text string, credentials int"))
    assert found.columns == ["doc_id", "text", "credentials"]
    assert sorted(len(r["credentials"]) for r in found.collect()) == [0, 0, 0, 1]
    assert credential_scan.find_credentials(found.limit(0)).count() == 0


# ---------------------------------------------------------------- hard negatives


def plain_negatives(ids, labels, vectors, every, positives=5, negatives=3):
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = (vectors @ vectors[a]).astype("int64")
        order = [j for j in np.lexsort((ids, -scores)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:positives]:
            fits = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:negatives]
            out |= {(ids[a], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(fits)}
    return out


@pytest.mark.parametrize("shard_rows", [100_000, 300])
def test_negatives_equal_brute_force(spark, monkeypatch, shard_rows):
    draw = np.random.default_rng(3)
    ids, labels = np.arange(1500), draw.choice([0, 1, 1, 1, 2, 7], 1500)
    points = np.round(draw.normal(size=(1500, 6)) + labels[:, None] / 4, 1)
    points[::9] = points[0]                                                   # many ties
    rows = [(int(i), [float(x) for x in v], int(n)) for i, v, n in zip(ids, points, labels, strict=True)]
    odd = [(None, [1.0], 1), (2000, None, 1), (2050, [1.0, None], 1), (2100, [float("nan")], 1), (2150, [1.0], None), rows[50], rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, label int")
    found = hard_negatives.mine(hard_negatives.quantised(table, "vec_id", "v", "label"), F.col("id") % 50 == 0, shard_rows=shard_rows).collect()
    expected = plain_negatives(ids, labels, np.floor(points * 256), 50)
    assert len(found) == len(expected) > 100 and set(map(tuple, found)) == expected


def test_boxes_far_below_the_best_are_never_opened():
    """With rows in clusters, the search reads few of them."""
    draw = np.random.default_rng(1)
    vectors = np.round(np.repeat(draw.normal(size=(40, 4)) * 1000, 200, axis=0) + draw.normal(size=(8000, 4)))
    tree = hard_negatives.PackedTree.pack(np.arange(8000), np.zeros(8000), vectors)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, rows):
            Counted.read += rows.stop - rows.start
            return np.asarray(self)[rows]

    plain = tree.best(vectors[5], -1, 0, True, np.array([-np.inf]), np.array([np.inf]), 5)[0][0]
    tree.vectors = tree.vectors.view(Counted)
    assert tree.best(vectors[5], -1, 0, True, np.array([-np.inf]), np.array([np.inf]), 5)[0][0].tolist() == plain.tolist()
    assert plain.tolist() == np.sort(vectors @ vectors[5])[::-1][:5].tolist() and Counted.read < 2000


def test_percentages_are_exact(spark):
    rows = [(v,) for v in (0, 1, 3, 199, 2 ** 52 + 1)]
    found = spark.createDataFrame(rows, "s long").select("s", hard_negatives.percent_of(F.col("s"), 50, True), hard_negatives.percent_of(F.col("s"), 95, False))
    assert [tuple(r) for r in found.collect()] == [(s, -(-s * 50 // 100), s * 95 // 100) for s, in rows]


def test_no_negatives_without_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, v array<double>, label int")
    assert hard_negatives.mine(hard_negatives.quantised(empty, "vec_id", "v", "label"), F.col("id") % 50 == 0).count() == 0
