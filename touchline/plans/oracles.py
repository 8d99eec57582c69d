"""DuckDB statements that state what a job returns, for checking the Spark jobs.

Each ``sql/<job>.sql`` file is the final query of one job. A first line
``-- uses: matches`` or ``-- uses: matches, elo`` pulls in the shared stages
from ``sql/_<stage>.sql`` as common table expressions. The statements read
views named after the landed tables.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("touchline.plans") / "sql"
_STAGE_ORDER = ("matches", "elo", "fixtures", "features", "names")


def _read(name: str) -> str:
    return (_SQL / name).read_text(encoding="utf-8")


def statement(job: str) -> str:
    """The full DuckDB statement of one job, shared stages included."""
    body = _read(f"{job}.sql")
    first = body.splitlines()[0] if body else ""
    uses: list[str] = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    stages = [s for s in _STAGE_ORDER if s in uses]
    if not stages:
        return body
    ctes = ",\n".join(_read(f"_{s}.sql").strip() for s in stages)
    return f"WITH RECURSIVE\n{ctes}\n{body}"


def jobs_with_statements() -> list[str]:
    return sorted(
        p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB statement, for every job whose result SQL can state."""
    return {job: statement(job) for job in jobs_with_statements()}
