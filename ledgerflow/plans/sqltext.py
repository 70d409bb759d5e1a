"""Reference SQL (DuckDB dialect) for the load rules, built from a table spec.

These statements restate, with windows over plain SQL views named like the
input tables, what a feed load computes.  Tests run them with DuckDB and
compare with the Spark plans; they are a second formulation of the rules, not
part of the Spark execution path.
"""

from __future__ import annotations

from ..functions.parsing import NULL_TOKENS, decimal_shape
from ..spec import DATE, DECIMAL, INTEGER, TEXT, ColumnSpec, TableSpec

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def sql_null_tokens(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END"


def sql_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%d.%m.%Y') AS DATE) "
        f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


def sql_integer(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({expr}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def sql_decimal(expr: str, c: ColumnSpec) -> str:
    shape = decimal_shape(c.int_digits, c.scale)
    return (
        f"CASE WHEN regexp_full_match({expr}, '{shape}') "
        f"THEN TRY_CAST({expr} AS DECIMAL({c.precision},{c.scale})) END"
    )


def sql_text(expr: str, c: ColumnSpec) -> str:
    if c.limit is None:
        return expr
    n = c.limit
    return (
        f"CASE WHEN length({expr}) > {n} AND length(rtrim({expr}, ' ')) <= {n} "
        f"THEN substr({expr}, 1, {n}) ELSE {expr} END"
    )


def sql_value(expr: str, c: ColumnSpec) -> str:
    if c.kind == DATE:
        return sql_date(expr)
    if c.kind == INTEGER:
        return sql_integer(expr)
    if c.kind == DECIMAL:
        return sql_decimal(expr, c)
    return sql_text(expr, c)


def sql_type(c: ColumnSpec) -> str:
    return {DATE: "DATE", INTEGER: "INTEGER", DECIMAL: f"DECIMAL({c.precision},{c.scale})", TEXT: "VARCHAR"}[c.kind]


def parsed_rows_sql(spec: TableSpec, p: str = "") -> str:
    """CTEs ``files``, ``tok``, ``parsed``, ``ranked`` over one feed's catalog rows and line rows.

    ``parsed`` has raw texts ``t_<col>``, typed values, ``row_bad`` (a fault
    that refuses the file on any row) and ``surv_bad`` (a fault that refuses
    it on the surviving row); ``ranked`` adds ``rn`` (1 = survivor per key).
    """
    expected = ";".join(spec.expected_header)
    tok_cols = ", ".join(f"{sql_null_tokens(c.name)} AS t_{c.name}" for c in spec.columns)
    vals = ", ".join(f"{sql_value('t_' + c.name, c)} AS {c.name}" for c in spec.columns)
    id_col = "TRY_CAST(row_no AS INTEGER) AS id, " if spec.keep_id else ""
    row_bad = ["coalesce(surplus <> '', false)"]
    surv_bad = ["false"]
    if spec.keep_id:
        row_bad.append("id IS NULL")
    for c in spec.columns:
        if c.kind != TEXT:
            row_bad.append(f"(t_{c.name} IS NOT NULL AND {c.name} IS NULL)")
        if c.name in spec.key:
            row_bad.append(f"t_{c.name} IS NULL")
        elif c.name in spec.required:
            surv_bad.append(f"t_{c.name} IS NULL")
        if c.kind == TEXT and c.limit is not None:
            surv_bad.append(f"coalesce(length(rtrim(t_{c.name}, ' ')) > {c.limit}, false)")
    key = ", ".join(spec.key)
    return f"""
{p}files AS (
  SELECT file_id, file_name, delivered_at, period_start, period_end,
         lower(substr(header, strpos(header, ';') + 1)) = '{expected}' AS header_ok
  FROM extract_files WHERE feed = '{spec.name}'),
{p}tok AS (
  SELECT DISTINCT l.file_id, l.row_no, l.surplus, {tok_cols}
  FROM {spec.line_table} l JOIN {p}files f ON f.file_id = l.file_id),
{p}parsed AS (
  SELECT *, ({' OR '.join(row_bad)}) AS row_bad, ({' OR '.join(surv_bad)}) AS surv_bad
  FROM (SELECT file_id, row_no, surplus, {id_col}{', '.join('t_' + c.name for c in spec.columns)}, {vals} FROM {p}tok)),
{p}ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, {key} ORDER BY row_no DESC) AS rn FROM {p}parsed)"""


def accepted_sql(p: str = "") -> str:
    """CTEs ``bad_files`` and ``accepted`` (following ``parsed_rows_sql`` with the same prefix)."""
    return f"""
{p}bad_files AS (
  SELECT DISTINCT file_id FROM {p}ranked WHERE row_bad OR (rn = 1 AND surv_bad)),
{p}accepted AS (
  SELECT file_id, delivered_at FROM {p}files
  WHERE header_ok AND file_id NOT IN (SELECT file_id FROM {p}bad_files))"""


def loaded_cte(spec: TableSpec, name: str) -> str:
    """CTEs ending in ``<name>``: the loaded table of the feed (with file_id, row_no lineage)."""
    key = ", ".join(spec.key)
    cols = ", ".join(
        (["CAST(id AS INTEGER) AS id"] if spec.keep_id else [])
        + [f"CAST({c.name} AS {sql_type(c)}) AS {c.name}" for c in spec.columns]
    )
    p = f"{name}__"
    return f"""{parsed_rows_sql(spec, p)},{accepted_sql(p)},
{name}_ranked AS (
  SELECT r.*, a.delivered_at,
         row_number() OVER (PARTITION BY {key} ORDER BY a.delivered_at DESC, a.file_id DESC) AS fr
  FROM {p}ranked r JOIN {p}accepted a ON a.file_id = r.file_id WHERE r.rn = 1),
{name} AS (
  SELECT {cols}, file_id, row_no, delivered_at FROM {name}_ranked WHERE fr = 1)"""


def loaded_table_sql(spec: TableSpec) -> str:
    """A full statement returning the loaded table of the feed."""
    cols = ", ".join(spec.target_names)
    return f"WITH {loaded_cte(spec, 'loaded')}\nSELECT {cols} FROM loaded"


def with_loaded(specs: dict[str, TableSpec], body: str) -> str:
    """A statement whose ``body`` may use the loaded tables named by the dict keys.

    ``body`` is either a SELECT or further CTE definitions followed by a SELECT.
    """
    ctes = ",".join(loaded_cte(spec, alias) for alias, spec in specs.items())
    sep = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return "WITH " + ctes + sep + body


def faults_cte(specs, name: str = "faults") -> str:
    """CTEs ending in ``<name>``: every refusing fault of every file of the given feeds."""
    parts, ctes = [], []
    for spec in specs:
        p = f"{spec.name}__"
        ctes.append(parsed_rows_sql(spec, p))
        feed = f"'{spec.name}'"
        sel = f"SELECT {feed} AS feed, file_id, row_no"
        parts.append(f"SELECT {feed} AS feed, file_id, CAST(NULL AS BIGINT) AS row_no, CAST(NULL AS VARCHAR) AS column_name, "
                     f"'header' AS rule FROM {p}files WHERE NOT header_ok")
        parts.append(f"{sel}, 'surplus', 'surplus' FROM {p}parsed WHERE coalesce(surplus <> '', false)")
        if spec.keep_id:
            parts.append(f"{sel}, 'id', 'integer' FROM {p}parsed WHERE id IS NULL")
        for c in spec.columns:
            if c.kind != TEXT:
                parts.append(f"{sel}, '{c.name}', '{c.kind}' FROM {p}parsed WHERE t_{c.name} IS NOT NULL AND {c.name} IS NULL")
            if c.name in spec.key:
                parts.append(f"{sel}, '{c.name}', 'required' FROM {p}parsed WHERE t_{c.name} IS NULL")
            elif c.name in spec.required:
                parts.append(f"{sel}, '{c.name}', 'required' FROM {p}ranked WHERE rn = 1 AND t_{c.name} IS NULL")
            if c.kind == TEXT and c.limit is not None:
                parts.append(f"{sel}, '{c.name}', 'length' FROM {p}ranked "
                             f"WHERE rn = 1 AND length(rtrim(t_{c.name}, ' ')) > {c.limit}")
    return ",".join(ctes) + f",\n{name} AS (\n  " + "\n  UNION\n  ".join(parts) + ")"
