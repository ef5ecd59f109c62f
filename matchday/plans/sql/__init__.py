"""Reference SQL: each job's result stated as plain SQL over the landed tables.

One ``<job>.sql`` file per job states what the job returns, written independently of the
Spark code so the two can be compared on the same tables (DuckDB runs it in the tests).
A file may start with ``-- uses: a, b`` to build on other files; ``reference_sql``
inlines those as common table expressions, dependencies first.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with every file it uses inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
