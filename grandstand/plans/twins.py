"""Reference SQL for validating each job's output against DuckDB on sample data.

A job's reference query is stored in ``sql/FUNCTION.sql`` next to its module. It reads the input
tables as views of the same names. It may use the views in ``shared_views.sql``, and
``{RULE:column}`` placeholders to apply one of the text rules below to a column.
"""

import re
from collections.abc import Callable
from importlib import resources

_WHITESPACE_CHARS = r"\pZ\t-\r\x1c-\x1f\x85"
_ID_PATTERN = r"([A-Za-z]+)\P{Nd}*(\p{Nd}+)"
_TRIM_SQL = (
    f"regexp_replace(@, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"
)
_NORMALIZE_SQL = f"regexp_replace(lower(@), '[{_WHITESPACE_CHARS}:_-]', '', 'g')"

TEXT_RULES_SQL = {
    "trimmed": _TRIM_SQL,
    "plain": _NORMALIZE_SQL,
    "key": f"lower(trim(regexp_replace(coalesce(@, ''), '[{_WHITESPACE_CHARS}]+', ' ', 'g')))",
    "standard": (
        f"if(regexp_matches(@, '{_ID_PATTERN}'),"
        f" lower(regexp_extract(@, '{_ID_PATTERN}', 1)) || regexp_extract(@, '{_ID_PATTERN}', 2), {_NORMALIZE_SQL})"
    ),
    "number": rf"try_cast(regexp_extract({_TRIM_SQL}, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)",
    "time": (
        "if(length(@) = 19 AND @ >= '0001'"
        " AND strftime(try_cast(@ AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = @,"
        " try_cast(@ AS TIMESTAMP), NULL)"
    ),
}


def with_shared_views(query: str) -> str:
    """Make a query self-contained by prepending the shared views and expanding placeholders."""
    views = (resources.files(__package__) / "sql" / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{(\w+):(\w+)\}",
        lambda match: TEXT_RULES_SQL[match[1]].replace("@", match[2]),
        f"{views}SELECT * FROM (\n{query}\n)",
    )


def get_reference_sql(job: Callable) -> str:
    """Return the DuckDB query that produces the same rows as ``job(spark, data_dir)``."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return with_shared_views(sql_file.read_text(encoding="utf-8"))
