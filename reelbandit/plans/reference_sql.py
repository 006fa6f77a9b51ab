"""DuckDB reference SQL for queries whose result SQL can state.

Each query with a reference has a ``.sql`` file of the same name in the
``sql`` folder beside this module; the tables are views named after the
raw tables.  Tests compare each job's output with its reference.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                    out[name[:-4]] = f.read()
    return out
