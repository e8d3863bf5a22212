"""The cleaning rules written as DuckDB SQL text.

These fragments build the reference SQL used to test the Spark jobs: the same
rules, stated independently in another engine's dialect.
"""

from __future__ import annotations


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def sql_double(x: str) -> str:
    t = sql_strip(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '[+-]?inf(inity)?') THEN "
        f"CASE WHEN starts_with({t}, '-') THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END END"
    )


def sql_bigint(x: str) -> str:
    t = sql_strip(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END"


def sql_int(x: str) -> str:
    t = sql_strip(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END"


def sql_date(x: str) -> str:
    t = sql_strip(x)
    year = f"regexp_extract({t}, '^([0-9]{{4}})', 1)"
    month = f"coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1')"
    day = f"coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([T ](?s:.*))?)?)?') "
        f"THEN try_cast({year} || '-' || lpad({month}, 2, '0') || '-' || lpad({day}, 2, '0') AS DATE) END"
    )


def sql_three_capitals(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[A-Z]{{3}}'), false)"


def sql_is_number(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}))"
