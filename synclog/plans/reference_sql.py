"""Plain SQL statements of what some jobs compute, for checking them with another engine.

Each statement reads the tables as views named after them and returns the job's columns.
"""

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def statement(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
