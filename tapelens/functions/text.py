"""SQL string literals and templates."""

from collections.abc import Iterable
from string import Formatter, ascii_lowercase, ascii_uppercase

# All Unicode whitespace characters; the highest is the ideographic space (U+3000).
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def quoted(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal. Safe for untrusted input."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quoted_list(values: Iterable[str]) -> str:
    """Build comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(quoted, values))


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace; ``trim`` alone removes only spaces."""
    return f"btrim({text}, {quoted(WHITESPACE)})"


def ascii_lower(text: str) -> str:
    """Lowercase only ASCII letters, to avoid loading the Unicode case tables in each JVM."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def render_template(template: str, missing: str = "None", **fields: str) -> str:
    """Render a template such as ``"Symbol: {symbol}"`` for each row.

    Each placeholder refers to a column or an expression in ``fields``. Nulls are rendered as
    ``missing``.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(quoted(literal))
        if name:
            parts.append(
                f"coalesce(CAST({fields.get(name, name)} AS STRING), {quoted(missing)})"
            )
    return f"concat({', '.join(parts)})"
