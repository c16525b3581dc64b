"""String formatting and tokenization helpers."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Return the text as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def render_template(template: str, **fields: Column | str) -> Column:
    """Substitute the ``{placeholders}`` in a template. The result is null if any field is null.

    A placeholder refers to the column of the same name, unless ``fields`` maps it to a column or SQL expression.
    Values are inserted verbatim, even if they contain braces or percent signs.
    """
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            value = fields.get(name, name)
            parts.append(F.expr(value) if isinstance(value, str) else value)
    return F.concat(*parts)


def label_to_phrase(label_col: str, phrases: Mapping[str, str]) -> Column:
    """Map a label to its phrase, or to null if it is not in ``phrases``."""
    cases = " ".join(
        f"WHEN {quoted(key)} THEN {quoted(phrase)}" for key, phrase in phrases.items()
    )
    return F.expr(f"CASE {label_col} {cases} END")


def tokens(text: str) -> str:
    """Return SQL that tokenizes text into lowercase maximal runs of Unicode letters and numbers, in order."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}]+', 0)"
