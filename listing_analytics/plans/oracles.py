"""DuckDB SQL stating the exact result of queries, for checking them.

Each ``sql/<query>.sql`` file computes what the query of that name returns,
over views named after the tables.  Queries whose result is learned or
random have no file.
"""

from __future__ import annotations

from importlib import resources

TABLES = ["listings", "stored_predictions", "model_terms", "note_lines", "page_requests"]


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every query with an exact result."""
    folder = resources.files("listing_analytics.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
