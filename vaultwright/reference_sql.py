"""Reference SQL kept beside the code it describes, for testing the jobs.

Each ``<name>.sql`` file states, in DuckDB's dialect over the delivered
tables registered as views under their own names, what the job ``name``
returns. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("vaultwright.operators", "vaultwright.sources", "vaultwright.plans", "vaultwright.streaming")


def reference_sql() -> dict[str, str]:
    """Query name -> its reference SQL text."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
