"""SQL fragments for parsing raw strings: missing values, IDs, labels, numbers, dates and times.

Every function takes and returns Spark SQL strings. A record has 21 fields, and one ``selectExpr``
over these fragments takes a few JVM calls, whereas the equivalent ``Column`` tree takes thousands.
No fragment raises on invalid input, regardless of ANSI mode. ``nullif`` is avoided because it
makes Spark add a projection that copies the whole record.
"""

from __future__ import annotations

from collections.abc import Iterable

# Tokens that represent null in source files. They are matched exactly, before any trimming.
MISSING_TOKENS = (
    "",
    "null",
    "NULL",
    "NA",
    "N/A",
    "n/a",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
NUMBER_LIMIT = "1e9"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
LOOSE_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_PADDING = r"\p{IsWhite_Space}*+"
_TITLE_CASE_PATTERN = r"[A-Z][a-z]*+(?:[\s-][A-Z][a-z]*+)*+"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regex ``pattern``."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def matches_trimmed(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches ``pattern``, ignoring surrounding whitespace."""
    return matches(text, f"{_PADDING}(?:{pattern}){_PADDING}")


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return f"IF({text} IN ({to_sql_literals(MISSING_TOKENS)}), NULL, {text})"


def trimmed(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def identifier(text: str) -> str:
    """Remove double quotes and surrounding whitespace from an ID, preserving its case."""
    return trimmed(f"""replace({text}, '"', '')""")


def title_case(text: str) -> str:
    """Capitalize every run of letters: ``o'tarrin 3RD`` becomes ``O'Tarrin 3Rd``.

    ``initcap`` treats only spaces as word boundaries, so a temporary ``"| "`` marker is inserted
    after all other non-letters. A literal pipe gets its own marker, so it is preserved.
    """
    return (
        rf"replace(initcap(regexp_replace({text}, r'[^\p{{L}} ]', '$0| ')), '| ', '')"
    )


def label(text: str) -> str:
    """Trim and title-case a label, mapping ``nan`` to null. Normalized input takes a fast path."""
    return (
        f"CASE WHEN {matches(text, _TITLE_CASE_PATTERN)} THEN {text}"
        f" WHEN {trimmed(text)} != 'nan' THEN {title_case(trimmed(text))} END"
    )


def extract_numeric_text(text: str) -> str:
    """Return the trimmed ``text`` if it is a decimal number, otherwise null."""
    return _trim_if_matches(text, NUMBER_PATTERN)


def parse_double(numeric_text: str) -> str:
    """Parse a double, normalizing -0.0 to 0.0. Magnitudes of 1e9 or more become null."""
    double_expr = f"try_cast({numeric_text} AS DOUBLE)"
    return f"IF(abs({double_expr}) < {NUMBER_LIMIT}, {double_expr} + 0D, NULL)"


def parse_amount(numeric_text: str, double_expr: str) -> str:
    """Parse a string as a decimal rounded half-up to two places, so 133.085 becomes 133.09.

    Near-zero values are detected with ``double_expr`` and set to 0, which avoids decimal
    arithmetic on extreme exponents such as ``1e-999999``.
    """
    return (
        f"CASE WHEN abs({double_expr}) >= 1e-3 THEN try_cast({numeric_text} AS DECIMAL(12, 2))"
        f" WHEN {double_expr} IS NOT NULL THEN CAST(0 AS DECIMAL(12, 2)) END"
    )


def calendar_date(text: str) -> str:
    """Parse a year-month-day date such as ``2025-1-5``, or return null if it is invalid."""
    return f"try_cast({_trim_if_matches(text, DATE_PATTERN)} AS DATE)"


def clock_time(text: str) -> str:
    """Normalize an hour:minute:second time to ``HH:mm:ss``, or return null if it is invalid."""
    zero_padded = rf"regexp_replace({trimmed(text)}, r'\b\d\b', '0$0')"
    return (
        f"CASE WHEN {matches(text, TIME_PATTERN)} THEN {text}"
        f" WHEN {matches_trimmed(text, LOOSE_TIME_PATTERN)} THEN {zero_padded} END"
    )


def names_where(conditions: Iterable[tuple[str, str]]) -> str:
    """Build an array of the names whose condition is true, preserving input order."""
    elements = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in conditions
    )
    return f"array_compact(CAST(array({elements}) AS ARRAY<STRING>))"


def _trim_if_matches(text: str, pattern: str) -> str:
    return (
        f"CASE WHEN {matches(text, pattern)} THEN {text}"
        f" WHEN {matches_trimmed(text, pattern)} THEN {trimmed(text)} END"
    )
