"""Benchmark passages in training documents, found with a positional inverted index.

DataFrame functions only. The index holds postings (term, document, position)
of the rarest terms of each benchmark window; a posting also carries the
few words around it, so that a whole window is matched at its place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.frames import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words, whatever their case: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
#: Terms up to which the filter before the index keeps nearly all other words out.
FILTERED_TERMS = 32_768


def words(text: Column) -> Column:
    """Words in their order, case kept. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1), "")


def lowered(term: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(term, UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, id: str = "item_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """(window, items): each distinct run of ``size`` words, and the items that hold it.

    An item with fewer words, but not none, is one window.
    """
    items = benchmark.select(F.col(id).cast("string").alias("item"), F.transform(words(F.col(text)), lowered).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (items.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _slot(term: Column, slots: int, turn: int) -> Column:
    """Full lower-casing is coarser than A-Z only, and quick: no wanted term is missed."""
    return F.pmod(F.xxhash64(F.lower(term), F.lit(turn)), F.lit(slots)).cast("int")


def _filter_of(terms: DataFrame) -> tuple[Column, int]:
    """A small table of one byte per slot; each term marks two. It travels with the query, so its size is
    bounded: beyond ``FILTERED_TERMS`` terms more words pass, which the joins sort out."""
    slots = 1 << math.ceil(math.log2(32 * max(32, min(terms.count(), FILTERED_TERMS))))
    marks = bytearray(slots)
    marked = terms.select(F.explode(F.array(*[_slot(F.col("term"), slots, turn) for turn in (0, 1)])).alias("slot")).distinct()
    for r in marked.collect():
        marks[r["slot"]] = 1
    return F.lit(marks), slots


def _may_be(term: Column, marks: Column, slots: int) -> Column:
    hit = [F.substring(marks, _slot(term, slots, turn) + 1, F.lit(1)) == F.lit(bytearray(b"\1")) for turn in (0, 1)]
    return hit[0] & hit[1]


def document_frequency(documents: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """(term, documents): in how many documents each of ``terms`` occurs, over all of them."""
    marks, slots = _filter_of(terms)
    found = F.array_distinct(F.filter(words(F.col(text)), lambda w: _may_be(w, marks, slots)))
    seen = documents.select(F.explode(found).alias("term")).groupBy("term").count()
    return terms.join(seen.groupBy(lowered(F.col("term")).alias("term")).agg(F.sum("count").alias("n")), "term", "left").select(
        "term", F.coalesce("n", F.lit(0)).alias("documents"))


def anchored(windows: DataFrame, frequency: DataFrame, near_terms: int) -> DataFrame:
    """A row for each window and anchor (``key``, ``offset``, ``term``): its rarest different terms.

    There is one more than may be missing in a proximity match, so each match has an anchor. A window
    with too few terms for one has its rarest only.
    """
    keyed = windows.withColumn("key", F.xxhash64("window"))
    terms = F.transform(F.array_distinct("window"), lambda t: F.struct((F.array_position("window", t) - 1).cast("int").alias("offset"), t.alias("term")))
    placed = keyed.select("key", F.inline(terms)).join(frequency, "term")
    ranked = placed.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("documents", "offset", "term"))).alias("r"))
    rarest = ranked.select("key", F.explode(F.slice("r", F.lit(1), F.greatest(F.size("r") - near_terms + 1, F.lit(1)))).alias("r"))
    return keyed.join(rarest.select("key", "r.offset", "r.term"), "key")


def postings(documents: DataFrame, terms: DataFrame, keep: list[str], text: str = "text", size: int = WINDOW) -> DataFrame:
    """``keep`` columns, ``n_words`` and per posting ``term``, ``position``, ``first`` and ``around``.

    ``around`` are the words from position ``first`` on that a window of ``size`` words through the posting
    can reach. Each document has one more row, with nulls there.
    """
    marks, slots = _filter_of(terms)
    split = documents.select(*keep, words(F.col(text)).alias("w"))
    places = F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda i: _may_be(F.get("w", i), marks, slots))
    around = lambda i: F.struct(
        i.alias("position"), F.greatest(i - size + 1, F.lit(0)).alias("first"), lowered(F.get("w", i)).alias("term"),
        F.transform(F.slice("w", F.greatest(i - size + 1, F.lit(0)) + 1, F.lit(2 * size - 1)), lowered).alias("around"))
    found = split.select(*keep, F.size("w").cast("long").alias("n_words"),
                         F.when(F.size("w") > 0, F.transform(places, around)).alias("found"))
    rows = F.array_append(F.coalesce("found", F.array()), F.lit(None))
    return found.select(*keep, "n_words", F.explode(rows).alias("p")).select(*keep, "n_words", "p.*")


def window_matches(documents: DataFrame, windows: DataFrame, keep: list[str], text: str = "text", size: int = WINDOW,
                   near_terms: int = 8) -> DataFrame:
    """Per document and match: ``keep``, ``n_words``, ``key`` of the window, ``start``, ``length``, ``items`` and ``exact``.

    An exact match has all words of a window in order. A proximity match has at least ``near_terms`` of its
    different words within reach of one of its anchors, whichever words are missing. Each anchor gives its own
    row. Each document has exactly one row with ``own``, which is no match and has nulls.
    """
    vocabulary = windows.select(F.explode("window").alias("term")).distinct()
    index = stored(anchored(windows, document_frequency(documents, vocabulary, text), near_terms), "benchmark-windows")
    found = postings(documents, index.select("term").distinct(), keep, text, size)
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    exact = (start >= 0) & (F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("window"))
    near = F.size(F.array_intersect("around", "window")) >= near_terms
    joined = found.withColumn("term", F.coalesce("term", F.concat(F.lit(" "), F.xxhash64(*keep).cast("string")))).join(index, "term", "left")
    hit = F.when(F.col("window").isNotNull() & (exact | near), F.struct(
        F.col("key"), start.alias("start"), length.alias("length"), F.col("items"), exact.alias("exact")))
    return joined.select(*keep, "n_words", F.col("position").isNull().alias("own"), hit.alias("m")).select(*keep, "n_words", "own", "m.*")


def _near_places(matches: Column) -> Column:
    """How many places of ``matches`` (key, start, length, exact) have proximity matches only.

    Matches of one window that start less than its length apart are one place.
    """
    start = F.struct(F.lit(None).cast("long").alias("key"), F.lit(0).alias("until"), F.lit(0).alias("near"), F.lit(0).cast("long").alias("n"))

    def step(s: Column, m: Column) -> Column:
        same = s["key"].eqNullSafe(m["key"]) & (m["start"] < s["until"])
        return F.struct(m["key"].alias("key"), F.when(same & ~m["exact"], s["until"]).otherwise(m["start"] + m["length"]).alias("until"),
                        F.when(m["exact"], 0).when(same, s["near"]).otherwise(1).alias("near"),
                        F.when(same, s["n"]).otherwise(s["n"] + s["near"]).alias("n"))

    return F.aggregate(F.array_sort(matches), start, step, lambda s: s["n"] + s["near"])


def contamination(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per row of ``documents``: id, n_words, n_hit, n_items, items, n_near, contaminated.

    ``n_hit`` counts words inside any occurrence of a benchmark window, ``items`` are the ids (as strings,
    sorted) of the benchmark rows concerned, ``n_near`` counts proximity matches, each window once
    at each place. Rows with the same id and text are examined together and have equal results.
    """
    keyed = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    found = window_matches(keyed, benchmark_windows(benchmark, size=size), ["id", "content"], "text", size)
    match = F.when(F.col("exact").isNotNull(), F.struct("key", "start", "length", "exact"))
    gathered = found.groupBy("id", "content").agg(
        F.max("n_words").alias("n_words"), F.count_if("own").alias("rows"), F.collect_set(match).alias("matches"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("items")))))).alias("items"))
    gathered = gathered.withColumn("hits", F.filter("matches", lambda m: m["exact"]))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    results = gathered.select(
        "rows", F.col("id").alias(id), "n_words", F.size(covered).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        "items", _near_places(F.col("matches")).alias("n_near"), (F.size("hits") > 0).alias("contaminated"))
    return results.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy")).drop("rows", "copy")
