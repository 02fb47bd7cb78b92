"""SQL statements that state what some jobs return, used to test them.

Each file is a DuckDB query over the tables of one data folder,
registered as views under their own names.  A statement may build on
another one: ``{name}`` stands for the text of ``name.sql``, so a query
derived from PSI states only what it adds.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_USES = re.compile(r"\{([a-z0-9_]+)\}")


def _text(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def load(name: str) -> str:
    """The text of ``<name>.sql`` beside this module, with ``{other}`` replaced by that statement."""
    return _USES.sub(lambda m: load(m.group(1)), _text(name))


def available() -> list[str]:
    """Names of all statements shipped with the library."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
