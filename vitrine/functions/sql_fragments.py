"""The cleaning rules written as SQL text, for reference queries in DuckDB.

Each function returns an SQL expression string applying the same rule as the
Column function of the same name in :mod:`vitrine.functions.cleaning` and
:mod:`vitrine.functions.measures`.  The reference queries built from them
state independently what the Spark jobs must return.
"""

from __future__ import annotations

from vitrine.functions.calendar import HALF_LABELS, MONTH_NAMES, QUARTER_LABELS, WEEKDAY_NAMES
from vitrine.functions.cleaning import GENDER_LABELS, NOT_FOUND, NOT_INFORMED, WHITE_SPACE
from vitrine.sources.lines import MISSING_TOKENS

# A CSV field and the comma before it, for a matcher that never recurses.
FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"trim({x}, {lit(WHITE_SPACE)})"


def split_fields(line: str) -> str:
    raw = f"regexp_extract_all(',' || {line}, {lit(FIELD_PATTERN)}, 1)"
    unquote = "CASE WHEN f LIKE '\"%\"' AND length(f) >= 2 THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END"
    return f"list_transform({raw}, lambda f: {unquote})"


def missing_as_null(v: str) -> str:
    tokens = ", ".join(lit(t) for t in MISSING_TOKENS)
    return f"CASE WHEN {v} IN ({tokens}) THEN NULL ELSE {v} END"


def field(name: str, header: str = "header") -> str:
    return missing_as_null(f"fields[list_position({header}, {lit(name)})]")


def parse_id(x: str) -> str:
    return f"TRY_CAST(regexp_extract({strip(x)}, '^([+-]?\\d+)(?:\\.0*)?$', 1) AS INTEGER)"


def parse_quantity(x: str) -> str:
    return f"COALESCE(TRY_CAST(regexp_extract({strip(x)}, '^([+-]?\\d*)(?:\\.\\d*)?$', 1) AS INTEGER), 0)"


def parse_money(x: str) -> str:
    s = f"replace({strip(x)}, '.,', '.')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
        f"THEN TRY_CAST(ROUND(TRY_CAST({s} AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END"
    )


def parse_date(x: str) -> str:
    s = strip(x)
    return f"CAST(COALESCE(TRY_STRPTIME({s}, '%Y-%m-%d'), TRY_STRPTIME({s}, '%Y-%m-%d %H:%M:%S')) AS DATE)"


def standardize_gender(x: str) -> str:
    whens = " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in GENDER_LABELS.items())
    return f"CASE upper({strip(x)}) {whens} END"


def default_then_strip(x: str, default: str = NOT_INFORMED) -> str:
    return strip(f"COALESCE({x}, {lit(default)})")


def strip_or_default(x: str, default: str = NOT_FOUND) -> str:
    return f"COALESCE(NULLIF({strip(x)}, ''), {lit(default)})"


def _labels(values: tuple[str, ...]) -> str:
    return "[" + ", ".join(lit(v) for v in values) + "]"


def calendar_select(d: str) -> str:
    return ", ".join(
        [
            f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER) AS sk_tempo",
            f"{d} AS data",
            f"CAST(year({d}) AS INTEGER) AS ano",
            f"CAST(month({d}) AS INTEGER) AS mes",
            f"CAST(day({d}) AS INTEGER) AS dia",
            f"CAST(quarter({d}) AS INTEGER) AS trimestre",
            f"{_labels(WEEKDAY_NAMES)}[isodow({d})] AS nome_dia_semana",
            f"{_labels(MONTH_NAMES)}[month({d})] AS nome_mes",
            f"CASE WHEN month({d}) <= 6 THEN {lit(HALF_LABELS[0])} ELSE {lit(HALF_LABELS[1])} END AS semestre",
            f"{_labels(QUARTER_LABELS)}[quarter({d})] AS nome_trimestre",
        ]
    )


def pct(n: str, d: str) -> str:
    """n / d × 100, two places, half away from zero, via integer cents."""
    nn, dd = f"CAST(({n}) * 100 AS HUGEINT)", f"CAST(({d}) * 100 AS HUGEINT)"
    q = f"((20000 * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    signed = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) END)"


def ratio(n: str, count: str) -> str:
    """n / count, two places, half away from zero (count a whole number)."""
    nn, cc = f"CAST(({n}) * 100 AS HUGEINT)", f"CAST({count} AS HUGEINT)"
    q = f"((2 * abs({nn}) + abs({cc})) // (2 * abs({cc})))"
    signed = f"(CASE WHEN (({n}) < 0) <> (({count}) < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN ({count}) = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(25,2)) END)"


def parsed_lines(table: str, name: str) -> str:
    """CTEs ``{name}_hdr`` and ``{name}_rec`` parsing a line table whose header is line 1."""
    return f"""
{name}_hdr AS (
  SELECT arquivo, linha AS hlinha, {split_fields('texto')} AS header FROM {table} WHERE linha = 1
),
{name}_rec AS (
  SELECT l.arquivo, l.lote, l.linha, h.header, {split_fields('l.texto')} AS fields
  FROM {table} l JOIN {name}_hdr h ON l.arquivo = h.arquivo
  WHERE l.texto <> '' AND l.linha > h.hlinha
)"""


def parsed_store_lines(table: str, name: str, header_line: int) -> str:
    """CTEs for a line table whose header is its ``header_line``-th non-empty line."""
    return f"""
{name}_hdr AS (
  SELECT arquivo, linha AS hlinha, {split_fields('texto')} AS header,
         list_transform({split_fields('texto')}, lambda x: {strip('x')}) AS names
  FROM (SELECT *, row_number() OVER (PARTITION BY arquivo ORDER BY linha) AS n FROM {table} WHERE texto <> '')
  WHERE n = {header_line}
),
{name}_rec AS (
  SELECT l.arquivo, l.lote, l.linha, h.header, h.names, {split_fields('l.texto')} AS fields
  FROM {table} l JOIN {name}_hdr h ON l.arquivo = h.arquivo
  WHERE l.texto <> '' AND l.linha > h.hlinha
)"""
