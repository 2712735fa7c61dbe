"""Credentials in documents: strong patterns on their own, weak ones only where their counterparts are near.

A random-looking word, a login name or a service's address says little alone. Together, within one scope
of a text, they make a usable credential. All parts of a document lie in its own text, so the join of parts
with scopes runs beside the scan and nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.frames import carried, inner_name, restored, small_batches

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class Part:
    """What one kind of part looks like, its role in a credential, and the roles a weak one needs nearby."""

    kind: str
    role: str
    pattern: re.Pattern
    needs: tuple[str, ...] = ()


NAMED_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
#: Reported wherever they occur. A named value needs six characters.
STRONG = (
    Part("assign", SECRET, re.compile(r"(password|passwd|secret|token|api_?key)" + NAMED_VALUE + r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)),
    Part("access", IDENTIFIER, re.compile(r"AKIA[A-Z0-9]{16,}")),
    Part("hex", SECRET, re.compile(r"[0-9a-f]{24,}")),
)
LEAST_ASSIGNED = 6
#: Reported only with their counterparts in scope.
WEAK = (
    Part("login", IDENTIFIER, re.compile(
        r"(?<![a-z0-9])(?:user(?:_?name)?|login|client_?id|account_?id|access_?key_?id)" + NAMED_VALUE + r"[a-z0-9@._+-]{3,}", re.I | re.A), (SECRET,)),
    Part("random", SECRET, re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])"), (IDENTIFIER,)),
    Part("endpoint", ENDPOINT, re.compile(
        r"(?:https?|wss?|ftp|ldap|amqp|redis|mongodb|mysql|postgres(?:ql)?|jdbc:[a-z]{1,20})://[^\s\"'<>]+"), (IDENTIFIER, SECRET)),
)
KINDS = [part.kind for part in STRONG + WEAK]
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")


def _matches(part: Part, text: str) -> list[tuple[int, int]]:
    found = part.pattern.finditer(text)
    if part.kind == "assign":
        return [m.span() for m in found if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    if part.kind == "random":
        # A mixture of digits and both cases tells random text from long words and paths.
        return [m.span() for m in found if all(re.search(c, m[0]) for c in ("[0-9]", "[a-z]", "[A-Z]"))]
    return [m.span() for m in found]


def _outside(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``spans`` that overlap none of the ``taken`` ones."""
    if not taken or not spans:
        return spans
    edges = np.array(sorted(taken))
    starts, furthest = edges[:, 0], np.maximum.accumulate(edges[:, 1])
    before = np.searchsorted(starts, [end for _, end in spans])
    return [s for s, n in zip(spans, before, strict=True) if n == 0 or furthest[n - 1] <= s[0]]


def _scopes(spans: np.ndarray, text: str, reach: int) -> np.ndarray:
    """Around each span, ``reach`` characters either way, but not past a blank line."""
    lines = np.array([m.start() for m in BLANK_LINE.finditer(text)], "int64")
    bounds = np.concatenate([[0], lines, [len(text)]])
    at = np.searchsorted(lines, spans[:, 0], "right")
    return np.stack([np.maximum(spans[:, 0] - reach, bounds[at]), np.minimum(spans[:, 1] + reach, np.maximum(bounds[at + 1], spans[:, 1]))], 1)


def credential_spans(text: str | None, reach: int = 200) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then in the order of ``KINDS``."""
    text = text or ""
    found = {part.kind: _matches(part, text) for part in STRONG}
    strong = [span for spans in found.values() for span in spans]
    found["login"] = _outside(_matches(WEAK[0], text), strong)
    # Every weak part needs an identifier and a secret, itself included: without an identifier there is nothing to join.
    if found["access"] or found["login"]:
        for part in WEAK[1:]:
            found[part.kind] = _outside(_matches(part, text), strong + found["login"])
    starts = {role: np.sort(np.array([s for p in STRONG + WEAK if p.role == role for s, _ in found.get(p.kind, ())], "int64"))
              for role in (IDENTIFIER, SECRET)}
    for part in WEAK:
        if found.get(part.kind):
            scopes = _scopes(np.array(found[part.kind]), text, reach)
            linked = np.logical_and.reduce([np.searchsorted(starts[role], scopes[:, 1]) > np.searchsorted(starts[role], scopes[:, 0])
                                            for role in part.needs])
            found[part.kind] = [span for span, kept in zip(found[part.kind], linked, strict=True) if kept]
    return sorted(((kind, *span) for kind, spans in found.items() for span in spans), key=lambda s: (s[1], KINDS.index(s[0])))


def find_credentials(df: DataFrame, text: str = "text", reach: int = 200) -> DataFrame:
    """``df`` with ``credentials``: an array of (kind, start, end) in the whole ``text``, ends exclusive.

    Strong kinds are named secrets, access identifiers and long hexadecimal numbers. Weak kinds are a login
    name, reported with a secret in scope; random text, with an identifier; and an endpoint, with both. A scope
    reaches ``reach`` characters either way, up to a blank line. Weak parts inside stronger ones are
    left out. Null and empty texts have an empty array.
    """
    small_batches(df.sparkSession)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in credential_spans(t.as_py(), reach)]
                         for t in texts], spans)

    return restored(carried(df).withColumn("credentials", scan(inner_name(df, text))), df, "credentials")
