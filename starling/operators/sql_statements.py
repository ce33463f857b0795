"""Plain-SQL statements of what the queries compute, for checking them with a second engine.

Each ``sql/<name>.sql`` file states one query's result in DuckDB SQL over the input tables,
registered as views under their own names (``event_lines``, ``landed_files``,
``repo_daily_store``, ``user_daily_store``). A marker such as ``/*PARSED_EVENTS*/`` stands for
another file of the folder, included as a parenthesised subquery. These statements are
written independently of the Spark code (JSON decoding, time-zone handling and ordering are
done the way DuckDB does them), so agreement between the two is a real check.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"/\*([A-Z_]+)\*/")


def query_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql`` with every include marker expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(\n" + query_sql(m.group(1).lower()) + "\n)", text)
