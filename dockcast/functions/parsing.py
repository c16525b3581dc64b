"""Strict parsers for numbers, CSV and JSON. Malformed input yields null instead of raising an error.

These return SQL fragments rather than columns, so that they also compose inside lambda expressions.
"""

import re

from dockcast.functions.arrays import let

_DECIMAL_PATTERN = r"\A *(-?[0-9]+(?:\.[0-9]+)?) *\z"
_INTEGER_PATTERN = r"\A *(-?[0-9]+)(?:\.0+)? *\z"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'

# Matches a JSON string, even an unterminated one, or a JSON number in a value position.
_JSON_SCALAR_PATTERN = (
    r'(?s)"((?:[^"\\]++|\\.?)*+)(?:"|\z)'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Wrapper object keys for boxed values. They cannot collide with tagged keys.
_BOX_KEYS = {"_scalar": "=", "_items": "=["}
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"


def parse_integer(text: str) -> str:
    """Parse a 32-bit integer, allowing surrounding spaces and an all-zero fractional part."""
    return f"try_cast(regexp_extract({text}, r'{_INTEGER_PATTERN}') AS int)"


def parse_unit_count(text: str) -> str:
    """Parse a decimal number from 0 to 2147483647 and truncate it to an integer.

    The bounds are checked on the digit string, so a value that is out of range by even a tiny fraction is rejected.
    """
    number = f"regexp_extract({text}, r'{_DECIMAL_PATTERN}')"
    out_of_range = rf"{number} RLIKE r'\A(-|0*2147483647\.).*[1-9]'"
    return (
        f"if({out_of_range}, NULL, try_cast(substring_index({number}, '.', 1) AS int))"
    )


def parse_csv_fields(line: str, n_fields: int) -> str:
    """Parse a CSV record into unquoted fields. Return null unless it has exactly ``n_fields`` well-formed fields.

    ``from_csv`` tolerates stray and unclosed quotes, so it would accept malformed records as valid.
    """
    record_pattern = r"\A" + ",".join([_CSV_FIELD_PATTERN] * n_fields) + r"\z"
    fields = (
        f"regexp_extract({line}, r'{record_pattern}', {group})"
        for group in range(1, n_fields + 1)
    )
    unquoted = (
        rf"""replace(regexp_replace({field}, r'\A"|"\z', ''), '""', '"')"""
        for field in fields
    )
    return f"if({line} RLIKE r'{record_pattern}', array({', '.join(unquoted)}), NULL)"


def parse_json_object(text: str, fields: str, boxed: bool = False) -> str:
    """Parse a JSON object into a struct. Return null unless the text is a single object that matches ``fields``.

    ``fields`` is a schema such as ``a: string, b: struct<c: string>``. Each ``string`` holds a JSON value of any type,
    which the ``json_`` functions decode. The variant type would reject nested objects with duplicate keys and round
    numbers with exponents, so every scalar, including keys, is first rewritten as the tagged string
    ``"<number>:<string>"``.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as the first
    element of an array, followed by a sentinel with its hash. It is valid only if the second element is that sentinel.

    If ``boxed``, every scalar is wrapped in a struct with the field ``_scalar`` and every array in one with ``_items``.
    Nested arrays can then be parsed in the same pass, and a type mismatch nulls only the affected field.
    """
    tagged_json = f"""regexp_replace({text}, r'{_JSON_SCALAR_PATTERN}', '"$2:$1"')"""
    if boxed:
        tagged_json = _box_json_values(tagged_json)
    tagged_fields = re.sub(
        r"(\w+):", lambda match: f"`{_BOX_KEYS.get(match[1], ':' + match[1])}`:", fields
    )
    sentinel = f"string(xxhash64({text}))"
    wrapped_json = f"""concat('{{"items":[', {tagged_json}, ',{{"_mark":"', {sentinel}, '"}}]}}')"""
    schema = (
        f"items array<struct<{tagged_fields}, _mark: string>>, _corrupt_record string"
    )
    is_valid = (
        f"parsed._corrupt_record IS NULL AND get(parsed.items, 1)._mark = {sentinel}"
    )
    renamed = f"cast(parsed.items[0] AS struct<{fields}, _mark: string>)"
    return let(
        "parsed",
        f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})",
        f"if({is_valid}, {renamed}, NULL)",
    )


def json_string(value: str) -> str:
    """Decode a tagged JSON string. Return null for any other type."""
    return f"if(startswith({value}, ':'), substr({value}, 2), NULL)"


def json_number(value: str) -> str:
    """Decode a tagged JSON number as a double."""
    return f"try_cast({_extract_number_literal(value)} AS double)"


def json_integer(value: str) -> str:
    """Decode a tagged JSON number that exactly equals a 32-bit integer, such as ``30.0`` or ``3e1``."""
    digits = "regexp_replace(number, '[-.]|[eE].*', '')"
    scale = r"length(regexp_extract(number, r'\.([0-9]+)'))"
    exponent = "if(number RLIKE '[eE]', double(regexp_extract(number, '[eE](.*)')), 0)"
    n_significant = f"length(trim(TRAILING '0' FROM {digits}))"
    is_integer = f"{n_significant} = 0 OR {exponent} + length({digits}) - {n_significant} >= {scale}"
    return let(
        "number",
        _extract_number_literal(value),
        f"if({is_integer}, try_cast(double(number) AS int), NULL)",
    )


def _extract_number_literal(value: str) -> str:
    return f"if({value} RLIKE '^[-0-9]', substring_index({value}, ':', 1), NULL)"


def _box_json_values(tagged_json: str) -> str:
    """Wrap each scalar value and array of tagged JSON in an object. Invalid JSON remains invalid."""
    key_pattern = rf"{_JSON_STRING_PATTERN}(?=\s*+:)"
    scalar_pattern = f"{_JSON_STRING_PATTERN}|true|false"
    start_pattern = rf'(?s)\G((?:[^"tf\[]++|{key_pattern})*+)((\[)|{scalar_pattern})'
    end_pattern = rf'(?s)\G(?:[^"tf\]]++|{key_pattern})*+(?:\]|{scalar_pattern})'
    return f"""regexp_replace(regexp_replace({tagged_json}, r'{start_pattern}', '$1{{"=$3":$2'), r'{end_pattern}', '$0}}')"""
