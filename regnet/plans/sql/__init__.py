"""Reference SQL statements of the named queries, one ``<query>.sql`` file each.

Each statement states over the study tables (registered as views under their table
names) what the query of the same name returns. They run on any SQL engine with
``regexp_extract_all``, window functions and ``round_even``, and serve as independent
checks of the DataFrame plans.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
