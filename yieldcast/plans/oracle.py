"""DuckDB SQL that states what some queries return, one ``.sql`` file per
query beside this module, named after the query. Tables are referenced by
their names (``crop_stats``, ``crop_topic``, ``rainfall_monthly``,
``field_readings``) as views over the input folder."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
