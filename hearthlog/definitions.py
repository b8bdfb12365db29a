"""Reference implementations of the jobs in DuckDB SQL.

Each `.sql` file next to a job defines one result in terms of the input tables and other such results. The queries are
written for readability rather than scale, and serve as an independent check on the Spark code. Timestamps are returned
in UTC without a time zone. `${name(argument)}` expands to one of the macros in `SQL_MACROS`.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_MACRO_CALL_PATTERN = re.compile(r"\$\{(\w+)\((\w+)\)\}")

_EXPORT_NAME_PATTERN = "'.*(guatemala|india|peru|rwanda).*?_([-_0-9]+)[.]csv'"

# Macros shared by several queries. `@` is the placeholder for the column or table argument.
SQL_MACROS = {
    "utc": "make_timestamp(epoch_us(@))",
    "date": r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') AND @ > '0001' THEN try_cast(@ AS DATE) END",
    "instant": r"""
        CASE WHEN trim(@, ' ') > '0001' AND regexp_full_match(trim(@, ' '),
                 '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
             THEN try_cast(regexp_extract(trim(@, ' '), '^.{19}[.\d]*') AS TIMESTAMP)
                  - to_minutes(coalesce(
                        try_cast(regexp_extract(@, '([+-])\d\d:\d\d *$', 1) || '1' AS INT)
                        * (60 * try_cast(regexp_extract(@, '[+-](\d\d):\d\d *$', 1) AS INT)
                           + try_cast(right(trim(@, ' '), 2) AS INT)), 0)) END""",
    "decimal": r"""
        CASE WHEN regexp_full_match(trim(@, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(@ AS DOUBLE))
             THEN try_cast(@ AS DOUBLE) END""",
    "export_site": f"nullif(regexp_extract(lower(@), {_EXPORT_NAME_PATTERN}, 1), '')",
    "export_stamp": f"nullif(regexp_extract(lower(@), {_EXPORT_NAME_PATTERN}, 2), '')",
    "stamp_date": """
        CASE WHEN length(translate(@, '-_', '')) = 8 AND translate(@, '-_', '') > '0001'
             THEN try_strptime(translate(@, '-_', ''), '%Y%m%d')::DATE END""",
    "sampling_steps": """
        SELECT mission_id, list_sort(list(gap))[(count(*) + 1) // 2]::HUGEINT AS step
        FROM (
            SELECT mission_id,
                   epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY mission_id, ts < '2001-01-01' ORDER BY ts)) AS gap
            FROM @
        )
        WHERE gap > 0
        GROUP BY mission_id""",
    "device_tokens": r"""
        SELECT * EXCLUDE (dot_id, tokens, token), t.dot_id AS old_id,
               CASE WHEN length(token) > 1 AND token[1] IN ('r', 'l') THEN token[1] END AS side,
               nullif(token[if(side IS NULL, 1, 2):], '') AS bare_id,
               lpad(bare_id, greatest(length(bare_id), 4)::INT, '0') AS dot_id
        FROM (
            SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT AS token_no
            FROM (
                SELECT *, string_split(regexp_replace(regexp_replace(lower(coalesce(nullif(dot_id, 'LBC'), '')),
                              '([rl])[^a-z0-9]+([a-z0-9]+)', '\1\2', 'g'), '[^a-z0-9]+', ' ', 'g'), ' ') AS tokens
                FROM @
            )
        ) AS t""",
    "csv_records": r"""
        SELECT *, first([lower(name) FOR name IN cells]) OVER (PARTITION BY file_path ORDER BY row_no) AS header
        FROM (
            SELECT file_path, row_no,
                   [nullif(nullif(if(cell LIKE '"%"', trim(replace(cell[2:-2], '""', '"'), ' '), cell), ''), 'NA')
                    FOR cell IN [trim(raw[2:], ' ')
                                 FOR raw IN regexp_extract_all(',' || record, ',("[^"]*"|[^,"])*')]] AS cells
            FROM (
                SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS row_no
                FROM (
                    SELECT file_path, regexp_extract_all(ltrim(file_text, chr(65279)), '("[^"]*"|[^"\r\n])+') AS records
                    FROM @
                )
            )
        )""",
}


@cache
def _load_statements() -> dict[str, str]:
    def render_sql(path: Path) -> str:
        return _MACRO_CALL_PATTERN.sub(
            lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
            path.read_text(encoding="utf-8"),
        )

    return {
        path.stem: render_sql(path) for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _load_statements()


def build_query(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies as CTEs. Expects a view named after each input table."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REF_PATTERN.findall(_load_statements()[cte_name]):
            if has_sql_definition(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _load_statements()[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement})"
        for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
