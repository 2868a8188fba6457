"""Reference SQL, in DuckDB's dialect, that specifies the expected query results.

Each ``.sql`` file is stored next to the job it describes and reads the input tables by name. The tests
run them to check the Spark jobs against a second engine. ``${name}`` includes another file.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    return name in _find_sql_files()


def load_spec(name: str) -> str:
    """Load the SQL spec ``name``, recursively expanding its includes."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_spec(match[1])}", sql)
