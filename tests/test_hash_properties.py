"""Hash keys and fingerprints against a plain-Python version on generated values."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vaultwright import schemas
from vaultwright.operators.vault import staging_hash_keys

TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aAzZ |,é\t")), max_size=6))


def md5(s):
    return None if s is None else hashlib.md5(s.encode("utf-8")).hexdigest()


def fold(s):
    t = None if s is None else s.strip(" ")
    return ("unknown" if not t else t).lower()


def expected(row):
    id_, name, status, species, type_, gender, image, episode, url, created, on, ou, ln, lu = row
    sid = None if id_ is None else str(id_)
    cat = (lambda *p: None if any(x is None for x in p) else "".join(p))
    diff = "|".join("" if v is None else v for v in (name, status, gender, type_, image, url, created, episode))
    return (id_, md5(cat("character|", sid)), md5("location|" + fold(on)), md5("location|" + fold(ln)),
            md5("species|" + fold(species)), md5(cat("character_origin|", sid, "|", fold(on))),
            md5(cat("character_current_location|", sid, "|", fold(ln))),
            md5(cat("character_species|", sid, "|", fold(species))), None if id_ is None else md5(diff))


ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 10**12)), *[TEXT] * 13), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_hash_keys_match_plain_python(spark, rows):
    got = sorted(staging_hash_keys(spark.createDataFrame(rows, schemas.STAGING)).collect(), key=repr)
    want = sorted((expected(r) for r in rows), key=repr)
    assert [tuple(r) for r in got] == want
