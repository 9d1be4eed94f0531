"""DuckDB SQL that states, in the plainest way, what a query returns. The tests compare the two.

In a file, `$name` stands for the statement in `name.sql`. `$name(other)` also binds that file's
`$input` to the statement in `other.sql`.
"""

import re
from importlib.resources import files


def load_sql_statement(name: str, argument: str | None = None) -> str:
    """The complete statement in `<name>.sql`, over views named as the tables of a data folder."""

    def expand(use: re.Match) -> str:
        used, passed = (argument if word == "input" else word for word in use.groups())
        return f"(\n{load_sql_statement(used, passed)})"

    return re.sub(
        r"\$(\w+)(?:\((\w+)\))?",
        expand,
        files(__name__).joinpath(f"{name}.sql").read_text(),
    )
