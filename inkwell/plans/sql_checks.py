"""Independent SQL statements of what each query returns.

Beside the code of many queries lies ``<query>.sql``: a plain SQL statement
(DuckDB dialect, over the raw tables registered as views under their own
names) that computes the same result by the most direct route, with the
query's default parameters. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("inkwell.operators", "inkwell.plans", "inkwell.streaming")


def load_check_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
