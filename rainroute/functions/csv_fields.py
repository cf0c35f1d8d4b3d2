"""Strict CSV field splitting and type parsing.

Spark's CSV reader and casts are permissive: they tolerate malformed quotes, trim values and parse ``2017`` as a date.
Validation needs strict parsing, so each parser here accepts one exact format and returns null for anything else.

The functions take and return SQL strings. A wide table needs hundreds of these expressions, and building them from
Column objects would cost thousands of calls into the JVM.
"""

# A field is either quoted, with inner quotes doubled, or has no quotes. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Fast path: most quoted fields contain no commas or quotes, so the enclosing quotes can simply be stripped.
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def split_fields(line: str) -> str:
    """Split a line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {matches(line, f"{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+")} THEN split(replace({line}, '"'), ',')
        WHEN {matches(line, f"{_FIELD}(?:,{_FIELD})*+")} THEN transform(
            regexp_extract_all({line} || ',', r'\G({_FIELD}),'),
            field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
        END"""


def parse_text(text: str) -> str:
    """Convert an empty field to null."""
    return f"if({text} = '', NULL, {text})"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _if_matches(text, r"(?!0000)\d{4}-\d\d-\d\d", f"try_cast({text} AS date)")


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse an optionally signed integer within the range of ``sql_type``."""
    return _if_matches(text, r"[+-]?\d+", f"try_cast({text} AS {sql_type})")


def parse_whole_number(text: str) -> str:
    """Parse a 32-bit integer, allowing a zero fractional part as in spreadsheet exports (``905.0``)."""
    return _if_matches(
        text,
        r"[+-]?(?:\d+(?:\.0*)?|\.0+)",
        f"try_cast(try_cast({text} AS double) AS int)",
    )


def is_decimal(text: str) -> str:
    return matches(text, _DECIMAL)


def parse_decimal(text: str) -> str:
    """Parse a decimal with no exponent as a double."""
    return _if_matches(text, _DECIMAL, f"try_cast({text} AS double)")


def parse_float(text: str) -> str:
    """Parse a decimal with an optional exponent as a finite float."""
    cast_expr = f"try_cast({text} AS float)"
    return _if_matches(
        text,
        rf"{_DECIMAL}(?:[eE][+-]?\d+)?",
        f"if(abs({cast_expr}) < float('Infinity'), {cast_expr}, NULL)",
    )


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"if({matches(text, pattern)}, {value}, NULL)"
