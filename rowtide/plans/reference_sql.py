"""DuckDB reference SQL for jobs whose result plain SQL can state.

Each `sql/<job>.sql` file computes what the job of that name returns, over
the tables registered as views under their names. Tests run both and
compare. Shared steps live in `sql/_*.sql` fragments and are pasted in where
a file says `-- include: <fragment>`.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        if line.strip().startswith("-- include:"):
            name = line.split(":", 1)[1].strip()
            out.append(_expand((SQL_DIR / f"{name}.sql").read_text()))
        else:
            out.append(line)
    return "\n".join(out)


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL returning the same rows as the job."""
    return {
        p.stem: _expand(p.read_text())
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.stem.startswith("_")
    }
