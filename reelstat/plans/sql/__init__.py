"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file holds the final SELECT of one query. A first line
``-- uses: a, b`` names shared prelude files (``_a.sql``, ``_b.sql``) whose
common table expressions are placed before it. The SQL reads the views
``ratings``, ``movies``, ``rating_lines`` and ``movie_lines``. Tests run it in
DuckDB and compare the result with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql(name: str) -> str:
    """The complete SQL text for query ``name``, preludes included."""
    body = _read(f"{name}.sql")
    first = body.splitlines()[0] if body else ""
    preludes: list[str] = []
    if first.startswith("-- uses:"):
        for part in first[len("-- uses:"):].split(","):
            part = part.strip()
            if part:
                preludes.append(_read(f"_{part}.sql").strip().rstrip(","))
        body = "\n".join(body.splitlines()[1:])
    if not preludes:
        return body
    return "WITH " + ",\n".join(preludes) + "\n" + body.strip()
