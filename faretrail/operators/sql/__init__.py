"""DuckDB statements that state what some queries return, used to test them.

Each file is named for the query it describes and reads the raw tables as
views under their own names (trip_records, taxi_zones, ...). Statements may
use the silver cleaning stages (deduped, no_nulls, valid, enriched, silver)
defined once in silver_stages.sql; a statement may instead place them itself
with {{stages:RELATION}}, to run them over another relation.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "silver_stages")


def reference_sql(name: str) -> str:
    """The full statement for name, with the silver stages as leading CTEs."""
    stages = (_HERE / "silver_stages.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text().strip()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    stage_lines = [ln for ln in stages.splitlines() if not ln.lstrip().startswith("--")]
    stages = "\n".join(stage_lines).strip()
    marker = "{{stages:"
    if marker in body:
        # The statement names the relation the stages read instead of trip_records.
        start = body.index(marker)
        end = body.index("}}", start)
        source = body[start + len(marker):end].strip()
        return body[:start] + stages.replace("FROM trip_records", f"FROM {source}") + body[end + 2:]
    if body[:5].upper() == "WITH ":
        return f"WITH {stages},\n{body[5:]}"
    return f"WITH {stages}\n{body}"
