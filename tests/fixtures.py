"""Small invented inputs with the awkward values the warehouse must handle.

All names, URLs and ids below are made up for the tests.
"""

from __future__ import annotations

import json

from vaultwright import schemas

CREATED = "2020-01-01T00:00:00.000Z"

# id, name, status, species, type, gender, episode, origin_name, origin_url, location_name, location_url
EDGE_ROWS = [
    (1, "Ada", "Alive", "Human", "", "Female", "e/1,e/2", "Terra", "u/1", "Terra", "u/1"),
    (2, "Bo", "Dead", "Human", None, "Male", "e/1", "Terra", "u/1", "Luna", "u/2"),
    (3, "Cy", "unknown", "Alien", "Blob", "unknown", "", "unknown", "", "Luna", "u/3"),
    (4, "Di", "alive", "alien", "unknown", "Female", None, None, None, None, None),
    (5, "Ed", None, "", "", "Male", "e/2", " Terra ", "u/1", "", ""),
    (6, "Flo", "Alive", None, " ", "Female", "e/3", None, None, "unknown", ""),
    (7, "Hal", "Alive", "Human", "", "Female", "e/2", "Terra", "u/1", "Luna", "u/2"),
    (None, "Gus", "Dead", "Robot", "", "Male", "e/3", "Mars", "u/4", "Mars", "u/4"),
]


def staging_tuple(r):
    id_, name, status, species, type_, gender, episode, on, ou, ln, lu = r
    return (id_, name, status, species, type_, gender, f"img/{name}", episode, f"c/{name}", CREATED, on, ou, ln, lu)


def edge_staging(spark, rows=None):
    return spark.createDataFrame([staging_tuple(r) for r in (rows or EDGE_ROWS)], schemas.STAGING)


def replace(rows, id_, **changes):
    fields = ["id", "name", "status", "species", "type", "gender", "episode",
              "origin_name", "origin_url", "location_name", "location_url"]
    out = []
    for r in rows:
        if r[0] == id_:
            d = dict(zip(fields, r))
            d.update(changes)
            r = tuple(d[f] for f in fields)
        out.append(r)
    return out


def record_json(r) -> dict:
    """The API record a staging row was flattened from."""
    id_, name, status, species, type_, gender, episode, on, ou, ln, lu = r
    return {"id": id_, "name": name, "status": status, "species": species, "type": type_, "gender": gender,
            "origin": {"name": on, "url": ou}, "location": {"name": ln, "url": lu},
            "image": f"img/{name}", "episode": None if episode is None else ([] if episode == "" else episode.split(",")),
            "url": f"c/{name}", "created": CREATED}


def page_body(records, next_url=None) -> str:
    return json.dumps({"info": {"count": len(records), "next": next_url}, "results": records})
