"""Rewrite rules that translate the service's predicates and functions to Spark SQL.

The dialect uses two-valued logic: null is a value, and every predicate is either true or false. So
``Industry != 'Retail'`` and ``NOT Name LIKE 'A%'`` are true when the field is null, and a null in
an ``IN`` list matches null fields.

The rules operate on *masked* text, in which string literals are replaced by quoted indexes and
comments are stripped, so their contents are never mistaken for dialect syntax.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import partial

from objectframe.plans import dates

NAME = r"(?:[^\W\d]\w*|`[^`]+`)"
PATH = rf"{NAME}(?:\.{NAME})*"

_QUOTED_OR_COMMENT = re.compile(
    r"""(`[^`]*`)|('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|--[^\n]*|/\*(?!\+).*?\*/""",
    re.DOTALL,
)

# A predicate compares a field, or a function of a field, with a value or a list of values.
_LIST = r"\((?:[^()]|\([^()]*\))*\)"
_FIELD = rf"(?<![\w.`])(?!(?:AND|HAVING|NOT|OR|WHERE)\b){PATH}(?:\s*{_LIST})?"
_VALUE = rf"(?:{_LIST}|[^\s(),]+(?:{_LIST})?)"
_COMPARISON_OPERATOR = "(?:<=|>=|!=|<>|=|<|>)"

# Negations are parenthesized first, then rewritten to be true when the operand is false or null.
_NULL_REWRITES = {
    rf"({_FIELD})\s+NOT\s+((?:IN|LIKE)\b\s*{_VALUE})": r"NOT (\1 \2)",
    rf"\bNOT\s+({_FIELD}\s*(?:{_COMPARISON_OPERATOR}|\b(?:IN|LIKE)\b)\s*{_VALUE})": r"NOT (\1)",
    rf"\bNOT\s+(?!(?:FALSE|NULL|TRUE)\b)({PATH})(?=\s*(?:$|\)|\b(?:AND|OR|GROUP|ORDER|LIMIT)\b))": (
        r"NOT (\1)"
    ),
    r"\bNOT\s*\(": "true IS DISTINCT FROM (",
    rf"({_FIELD})\s+IN\s*\([^()]*\bNULL\b[^()]*\)": r"(\g<0> OR \1 IS NULL)",
    r"(?:!=|<>)\s*NULL\b": " IS NOT NULL",
    r"(?<![<>])=\s*NULL\b": " IS NULL",
    r"!=|<>": " IS DISTINCT FROM ",
}

# Map service syntax to Spark SQL: counts, date parts, and unquoted timestamp and date literals.
_SYNTAX_REWRITES = {
    r"\bCOUNT\s*\(\s*\)": "count(*)",
    r"\bCOUNT_DISTINCT\s*\(": "count(DISTINCT ",
    r"\bCALENDAR_(YEAR|QUARTER|MONTH)\s*\(": r"\1(",
    r"\bDAY_IN_(WEEK|MONTH|YEAR)\s*\(": r"dayof\1(",
    r"\bHOUR_IN_DAY\s*\(": "hour(",
    r"\bDAY_ONLY\s*\(": "date(",
    r"\b(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:?\d\d)": (
        r"convert_timezone('\2', 'UTC', TIMESTAMP_NTZ'\1')"
    ),
    r"\b(\d{4}-\d\d-\d\d)\b": r"DATE'\1'",
}


def mask(query: str) -> tuple[str, list[str]]:
    """Return the masked query, without trailing semicolons, and the extracted string literals."""
    literals: list[str] = []

    def mask_token(match: re.Match) -> str:
        if not match[2]:
            return match[1] or " "
        literals.append(match[2])
        return f"'{len(literals) - 1}'"

    return _QUOTED_OR_COMMENT.sub(mask_token, query).rstrip("; \t\r\n"), literals


def unmask(masked_query: str, literals: list[str]) -> str:
    """Restore the string literals in a masked query."""
    return re.sub(r"'(\d+)'", lambda match: literals[int(match[1])], masked_query)


def to_spark_sql(masked_query: str, today: dt.date) -> str:
    """Translate a masked query with no subqueries to masked Spark SQL."""
    relative_date_pattern = (
        rf"({_FIELD})\s*({_COMPARISON_OPERATOR})\s*({dates.RELATIVE_DATE})"
    )
    rewrites = {
        relative_date_pattern: partial(_rewrite_date_comparison, today),
        **_NULL_REWRITES,
        **_SYNTAX_REWRITES,
    }
    for pattern, replacement in rewrites.items():
        masked_query = re.sub(pattern, replacement, masked_query, flags=re.IGNORECASE)
    return masked_query


def _rewrite_date_comparison(today: dt.date, match: re.Match) -> str:
    field, operator, literal = match.groups()
    start, end = dates.span(literal, today)
    in_range = f"({field} >= {start} AND {field} < {end})"
    return {
        "=": in_range,
        "<": f"{field} < {start}",
        ">=": f"{field} >= {start}",
        "<=": f"{field} < {end}",
        ">": f"{field} >= {end}",
    }.get(operator, f"(NOT {in_range})")
