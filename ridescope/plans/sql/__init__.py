"""DuckDB SQL stating what each report returns, for testing the Spark plans.

Each ``<report>.sql`` holds the final step of one report; it runs after the shared
prefix ``cleaned_inputs.sql``, which cleans the raw tables by brute force (every pickup
against every place). The tables are read as views named after the input tables.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "cleaned_inputs"


def statement_file(name: str) -> str:
    """Text of one ``.sql`` file of this package (a report body or the shared prefix)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def report_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != PREFIX)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for one report."""
    # A body starting with a comma adds its own common table expressions to the list.
    return f"{statement_file(PREFIX).rstrip()}\n{statement_file(name).strip()}"


def queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in report_names()}
