"""End-to-end jobs built from eltkit's functions and operators.

Some jobs ship a DuckDB statement of what they compute (``*.sql`` files in this folder), used by the
test suite as an independent statement of the expected result.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


_INCLUDE = re.compile(r"@include\((\w+)\)")


def expected_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder, with ``@include(other)`` replaced by that statement."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(\n" + expected_sql(m.group(1)) + "\n)", text)


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
