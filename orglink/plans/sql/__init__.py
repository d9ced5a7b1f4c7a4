"""Reference SQL for the jobs, as stage-sized SELECTs over the extract tables.

Each ``<stage>.sql`` file is one SELECT that may read the extract tables and
earlier stages; its first line lists those stages (``-- needs: a, b``).
``reference_sql(name)`` chains a stage and everything it needs into one
``WITH`` query that DuckDB can run over views named after the extract tables.
Tests compare each job with its reference query.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent


@lru_cache(maxsize=None)
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (_HERE / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    needs: tuple[str, ...] = ()
    if first.startswith("-- needs:"):
        needs = tuple(n.strip() for n in first[len("-- needs:"):].split(",") if n.strip())
    else:
        body = text
    return needs, body.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    needs, _ = _read(name)
    for n in needs:
        if n not in seen:
            _order(n, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The stage ``name`` as one self-contained SQL query."""
    chain: list[str] = []
    _order(name, chain)
    ctes = ",\n".join(f"{n} AS (\n{_read(n)[1]}\n)" for n in chain)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def available() -> list[str]:
    """Names of all stages that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
