"""Reference implementations of the named queries in DuckDB SQL.

The statements are deliberately naive and independent of the Spark code; the tests compare the two.
Input tables are referenced by name. A `$name` placeholder expands to the common table
expressions in `shared/name.sql`.
"""

import re
from importlib.resources import files

# Surrogate keys that a job may assign arbitrarily, so its reference SQL omits them.
GENERATED_ID_COLUMNS = {
    "load_bundles": ["game_id"],
    "rebuild_store_from_feed": ["game_id"],
    "stream_finals_into_store": ["game_id"],
    "stream_load_games": ["game_id"],
    "upsert_seasons": ["season_id"],
    "upsert_teams": ["team_id"],
}

_SQL_FOLDER = files(__name__)


def load_statements() -> dict[str, str]:
    """Load the available reference SQL statements, keyed by query name."""
    sql_files = (file for file in _SQL_FOLDER.iterdir() if file.name.endswith(".sql"))
    return dict(
        sorted(
            (
                file.name.removesuffix(".sql"),
                _expand_placeholders(file.read_text("utf-8")),
            )
            for file in sql_files
        )
    )


def _expand_placeholders(text: str) -> str:
    def load_shared_ctes(match: re.Match) -> str:
        return _expand_placeholders(
            (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text("utf-8")
        ).rstrip()

    return re.sub(r"\$([a-z_]+)", load_shared_ctes, text)
