"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

`layers.sql` builds the warehouse layers from the landing tables (registered
as views under their own names) as common table expressions; each other file
is the final SELECT of one query over those layers, after further expressions of its own if need be.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def query_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "layers.sql"
    )


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement (layer CTEs followed by the final SELECT)."""
    layers = _text("layers.sql").rstrip().rstrip(";")
    return {name: f"{layers}\n{_text(name + '.sql')}" for name in query_names()}
