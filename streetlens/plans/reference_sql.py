"""Reference SQL: independent DuckDB statements of what the jobs return.

Each ``sql/<query>.sql`` file restates one job in plain SQL over the raw
tables (registered as views under their table names). Its first line names
the decoded inputs it needs, e.g. ``-- inputs: traffic, weather``; those come
from the ``sql/decoded_<topic>.sql`` fragments, which spell out the decoding
rules in SQL. The tests run both sides on small tables and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INPUTS_PREFIX = "-- inputs:"


def _fragment(name: str) -> str:
    lines = (SQL_DIR / f"decoded_{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def reference_sql(query: str) -> str | None:
    """The full DuckDB statement for ``query``, or None if it has none."""
    path = SQL_DIR / f"{query}.sql"
    if not path.exists():
        return None
    lines = path.read_text().splitlines()
    inputs: list[str] = []
    if lines and lines[0].startswith(_INPUTS_PREFIX):
        inputs = [x.strip() for x in lines[0][len(_INPUTS_PREFIX):].split(",") if x.strip()]
        lines = lines[1:]
    notes = []
    while lines and (lines[0].startswith("--") or not lines[0].strip()):
        notes.append(lines.pop(0))
    head = "\n".join(notes).strip()
    head = head + "\n" if head else ""
    body = "\n".join(lines).strip()
    if not inputs:
        return head + body
    ctes = ",\n".join(_fragment(name) for name in inputs)
    for start in ("WITH RECURSIVE", "WITH"):
        if body.upper().startswith(start):
            return f"{head}{start} {ctes},\n{body[len(start):].lstrip()}"
    return f"{head}WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("decoded_"))
