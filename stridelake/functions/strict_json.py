"""Strict JSON Lines parsing with Spark's built-in parser.

Spark's JSON source has two problems for landing files: it accepts trailing content after the
closing brace, and it reads quoted numbers as null. These expressions fix both. They are built as
SQL strings so that catalog views and DataFrames share one definition.
"""

from collections.abc import Sequence

# The number grammar from RFC 8259.
_INTEGER = r"-?+(?:0|[1-9][0-9]*+)"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# The parser's output format for numbers whose original formatting it does not preserve.
_RENDERED_NUMBER = r"(?:0|-?+[0-9]++\.[0-9]++(?:E-?+[0-9]++)?+)"

# A string literal. Possessive quantifiers prevent a regex stack overflow on long strings.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'

_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_error')"
)


def parse_fields(line: str, keys: Sequence[str]) -> str:
    """Build a SQL generator that yields one struct per line, with each key's value as a string.

    Strings are unescaped, other values keep their JSON text, and keys must match exactly.
    The struct is only valid where ``is_object`` is true.
    """
    return _parse(line, line, ", ".join(f"`{key}` string" for key in keys))


def parse_entries(line: str) -> str:
    """Parse like ``parse_fields``, but collect all top-level keys into an ``entries`` map.

    Every string, including keys, is prefixed with ``s`` to distinguish "1" from 1.
    """
    prefixed = f"""regexp_replace({line}, r'{_STRING}', '"s$1')"""
    document = f"""concat('{{"entries":', {prefixed}, '}}')"""
    return _parse(line, document, "entries map<string, string>")


def is_object(parsed: str) -> str:
    """Check that a parsed struct's source line is exactly one strictly valid JSON object."""
    return f"({parsed} IS NOT NULL AND {parsed}._error IS NULL)"


def number_value(text: str, sql_type: str, line: str, key: str) -> str:
    """Cast a field to ``sql_type``; null unless it is a JSON number of that type and in range."""
    pattern = _NUMBER if sql_type == "double" else _INTEGER
    cases = rf"WHEN {text} RLIKE r'\A{pattern}\z' THEN try_cast({text} AS {sql_type})"
    if sql_type == "double":
        cases += (
            f" WHEN {_overflows(text)} THEN try_cast({_raw_value(line, key)} AS double)"
        )
    return f"CASE {cases} END"


def text_value(text: str, line: str, key: str) -> str:
    """Return a field as a string, preserving the original formatting of unquoted numbers.

    The parser turns the phone number 5551234567.0 into 5.551234567E9, and -0 into 0. Only values
    that could be or contain such a number are reparsed.
    """
    maybe_reformatted = (
        rf"{text} RLIKE r'\A(?:[\[{{]|{_RENDERED_NUMBER}\z)' OR {_overflows(text)}"
    )
    starts_lowercase = f"left({text}, 1) BETWEEN 'a' AND 'z'"
    return f"IF(NOT {starts_lowercase} AND ({maybe_reformatted}), {_raw_value(line, key)}, {text})"


def _overflows(text: str) -> str:
    """Check whether a value is the parser's output for a number that overflows a double."""
    return f"""{text} IN ('"Infinity"', '"-Infinity"')"""


def _raw_value(line: str, key: str) -> str:
    """Extract a top-level key's value, quoting all numbers first to preserve their formatting.

    Each quoted number is delimited by the line's own hash, which cannot occur in the line.
    """
    sentinel = f"concat('#', xxhash64({line}), '#')"
    next_number_pattern = rf"""\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})"""
    replacement = f"""concat('$1"', {sentinel}, '$3', {sentinel}, '"')"""
    value = f"get_json_object(regexp_replace({line}, r'{next_number_pattern}', {replacement}), '$.{key}')"
    return f"""replace(replace(replace({value}, '"' || {sentinel}), {sentinel} || '"'), {sentinel})"""


def _parse(line: str, document: str, schema: str) -> str:
    """Parse JSON in a generator so it runs once, however many filters and columns reference it."""
    validated = f"CASE WHEN {_has_no_trailing_content(line)} THEN {document} END"
    return (
        f"explode(array(from_json({validated}, '{schema}, _error string', {_OPTIONS})))"
    )


def _has_no_trailing_content(line: str) -> str:
    """Check that nothing follows the line's first JSON value, assuming it starts with one.

    Flat objects take a fast path. Any other line is wrapped in an array and followed by its own
    hash, which must then parse as the second element.
    """
    digest = f"cast(xxhash64({line}) AS string)"
    second_item = f"get_json_object(concat('[', {line}, ',', {digest}, ']'), '$[1]')"
    return f"{_is_flat(line)} OR {second_item} = {digest}"


def _is_flat(line: str) -> str:
    """Check the common case: the line starts with a brace and ends with its only closing brace."""
    return f"(startswith({line}, '{{') AND substring_index({line}, '}}', 1) || '}}' = {line})"
