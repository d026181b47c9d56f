"""DuckDB reference queries for parsing the raw lines of CSV game exports."""

from tipoff.plans.csv_exports import NUMERIC_COLUMNS
from tipoff.schemas import DOUBLE, GAME_COLUMNS

_CELL_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_DECIMAL = "-?[0-9]+([.][0-9]+)?"
_INTEGER = "-?[0-9]+"


def _parse_number_sql(column: str, as_double: bool = False) -> str:
    data_type = DOUBLE if as_double else NUMERIC_COLUMNS[column]
    pattern = _DECIMAL if data_type == DOUBLE else _INTEGER
    cast_expr = f"try_cast({column} AS {data_type.simpleString()})"
    return f"if(regexp_full_match({column}, '{pattern}'), {cast_expr}, NULL)"


_CELL_PROJECTION = ", ".join(
    f"nullif(cells[list_position(names, '{c}')], '') AS {c}" for c in GAME_COLUMNS
)
_HAS_BAD_NUMBER = " OR ".join(
    f"({c} NOTNULL AND {_parse_number_sql(c)} ISNULL)" for c in NUMERIC_COLUMNS
)

_PARSED_LINES = f"""
WITH trimmed AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS ended,
        if(is_header AND starts_with(ended, chr(65279)), ended[2:], ended) AS text
    FROM game_lines
), split AS MATERIALIZED (
    SELECT file_name, line_no, is_header, text,
        if(
            regexp_full_match(text, '{_CELL_PATTERN}(?:,{_CELL_PATTERN})*'),
            [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(text || ',', '({_CELL_PATTERN}),', 1)],
            NULL
        ) AS cells
    FROM trimmed
), headers AS MATERIALIZED (
    SELECT file_name, names,
        list_sort([name FOR name IN names IF name IN {list(GAME_COLUMNS)}])
            IS NOT DISTINCT FROM {sorted(GAME_COLUMNS)} AS header_ok
    FROM (
        SELECT file_name, [if(strlen(c) = length(c), lower(c), c) FOR c IN cells] AS names
        FROM split WHERE is_header
    )
), bound AS MATERIALIZED (
    SELECT file_name, line_no, header_ok, len(cells) = len(names) AS fits, {_CELL_PROJECTION}
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND text != ''
), parsed AS (
    SELECT *, CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN fits IS NOT TRUE THEN 'bad_shape'
        WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
        ELSE 'accepted' END AS outcome
    FROM bound
)
"""

ACCEPTED_GAME_LINES = f"""
{_PARSED_LINES}
SELECT file_name, line_no,
    {", ".join(f"{_parse_number_sql(c)} AS {c}" if c in NUMERIC_COLUMNS else c for c in GAME_COLUMNS)}
FROM parsed WHERE outcome = 'accepted'
"""

CSV_FILE_AUDIT = f"""
{_PARSED_LINES}
SELECT file_name, headers.header_ok,
    count(outcome) AS data_lines,
    count(*) FILTER (outcome = 'bad_header') AS bad_header,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
    count(*) FILTER (outcome = 'bad_number') AS bad_number,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'accepted' AND {" || ".join(GAME_COLUMNS)} IS NULL) AS incomplete
FROM headers LEFT JOIN parsed USING (file_name)
GROUP BY ALL
"""

_BAD_COLUMN_EXPRS = (
    f"if({c} NOTNULL AND {_parse_number_sql(c, True)} ISNULL, '{c}', NULL)"
    for c in NUMERIC_COLUMNS
)

GAME_LINES_AS_DOUBLES = f"""
{_PARSED_LINES}
SELECT file_name, line_no,
    [{", ".join(_parse_number_sql(column, True) for column in NUMERIC_COLUMNS)}] AS numbers,
    [name FOR name IN [{", ".join(_BAD_COLUMN_EXPRS)}] IF name NOTNULL] AS bad_columns
FROM parsed WHERE outcome IN ('accepted', 'bad_number')
"""
