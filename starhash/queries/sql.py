"""Independent DuckDB reference implementations that the tests compare query results against.

Each ``<name>.sql`` file next to a query holds one SELECT. A ``-- uses: a, b as c`` line includes
other definitions as CTEs, optionally under an alias.

Rounding is implemented differently from the library. Amounts are computed in integer cents, and
``round_even`` is applied to a quotient of integers, so ties are represented exactly.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template

from starhash.functions.privacy import HashKey


@cache
def definitions() -> dict[str, str]:
    """Return the text of every SQL file in the subpackages, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_statement(name: str, key: HashKey) -> str:
    """Build a complete SQL statement that reads from views named after the input tables."""
    dependencies = _resolve_dependencies(name, name).items()
    ctes = ",\n".join(
        f"{alias} AS (\n{definitions()[dep_name]})" for alias, dep_name in dependencies
    )
    inner_pad, outer_pad = key.pads()
    template = Template(f"WITH {ctes}\nSELECT * FROM {name}")
    return template.safe_substitute(
        inner_pad=inner_pad.hex(), outer_pad=outer_pad.hex()
    )


def _resolve_dependencies(name: str, alias: str) -> dict[str, str]:
    """Return an alias-to-name mapping of the transitive dependencies, then the definition itself."""
    uses_match = re.search(r"^-- uses: (.+)$", definitions()[name], re.MULTILINE)
    dependencies = {}
    for entry in uses_match[1].split(", ") if uses_match else ():
        dep_name, _, dep_alias = entry.partition(" as ")
        dependencies |= _resolve_dependencies(dep_name, dep_alias or dep_name)
    return dependencies | {alias: name}
