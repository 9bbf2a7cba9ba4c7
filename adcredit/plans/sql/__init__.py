"""Reference SQL (DuckDB) for the jobs whose result SQL can state, one file per job."""

from __future__ import annotations

from importlib import resources

SHARED = "shared_attribution"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    files = (item.name for item in resources.files(__package__).iterdir())
    return sorted(name[:-4] for name in files if name.endswith(".sql") and name != f"{SHARED}.sql")


def reference_query(name: str) -> str:
    """The whole query of job ``name``, with the shared attribution part in its place."""
    return _read(name).replace("{attribution}", _read(SHARED).rstrip())
