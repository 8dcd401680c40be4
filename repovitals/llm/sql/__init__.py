"""DuckDB SQL reference implementations of some corpus queries, used to validate their results."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql``. It expects its input tables to be registered by name."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
