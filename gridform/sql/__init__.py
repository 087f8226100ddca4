"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file is one statement over the landed tables registered as
views under their own names. Shared building blocks live in files whose names
start with an underscore and are spliced in as common table expressions.
``load(name)`` returns the full statement.
"""

from __future__ import annotations

from importlib import resources

_DURATION = """(CASE WHEN regexp_full_match({c}, '(\\d+) days (\\d{{2}}):(\\d{{2}}):(\\d{{2}})(\\.(\\d{{1,6}}))?')
  THEN CAST(regexp_extract({c}, '^(\\d+) days', 1) AS BIGINT) * 86400000
     + CAST(regexp_extract({c}, ' (\\d{{2}}):', 1) AS BIGINT) * 3600000
     + CAST(regexp_extract({c}, ':(\\d{{2}}):', 1) AS BIGINT) * 60000
     + CAST(regexp_extract({c}, ':(\\d{{2}})(\\.\\d+)?$', 1) AS BIGINT) * 1000
     + CASE WHEN regexp_extract({c}, '\\.(\\d{{1,6}})$', 1) = '' THEN 0
            ELSE CAST(substr(rpad(regexp_extract({c}, '\\.(\\d{{1,6}})$', 1), 3, '0'), 1, 3) AS BIGINT) END
  END)"""


def duration_ms(column: str) -> str:
    """SQL expression: milliseconds of duration text 'D days HH:MM:SS[.ffffff]', else null."""
    return _DURATION.format(c=column)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _blocks() -> dict[str, str]:
    return {
        "q1_ms": duration_ms("q1"),
        "q2_ms": duration_ms("q2"),
        "q3_ms": duration_ms("q3"),
    }


BLOCKS = ("entries", "features", "leak_free", "split", "vocab", "upcoming")


def compose(body: str) -> str:
    """Splice the shared blocks marked ``-- @<block>`` into a statement."""
    for block in BLOCKS:
        marker = f"-- @{block}"
        if marker in body:
            body = body.replace(marker, _text(f"_{block}.sql"))
    return body.format(**_blocks())


def load(name: str) -> str:
    """The full statement of ``<name>.sql`` with its shared blocks spliced in."""
    return compose(_text(f"{name}.sql"))


def names() -> list[str]:
    """Names of all statements (files without a leading underscore)."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
