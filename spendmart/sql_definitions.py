"""Plain DuckDB SQL that states what a query returns, written for clarity and without regard to scale.

Each package keeps the definitions of its queries in its `sql` folder, and the tests compare the two. A definition may
read another one like a table.
"""

import re
from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Every definition by name, as one statement over the input tables."""
    texts = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
    read_of_definition = re.compile(rf"\b(FROM|JOIN) ({'|'.join(texts)})\b")

    def standalone(name: str) -> str:
        return read_of_definition.sub(
            lambda read: f"{read[1]} (\n{standalone(read[2])})", texts[name]
        )

    return {name: standalone(name) for name in texts}
