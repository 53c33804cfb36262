"""String expressions: pair keys, message text, words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of Unicode white space (tab, newline, no-break and
# ideographic spaces included); Spark's trim removes only ASCII spaces.
UNICODE_SPACE = r"(?U)\s"
_TRIM_PATTERN = r"(?U)^\s+|\s+$"

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: str | Column) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(col(c), _TRIM_PATTERN, "")


def pair_key(fan_id: str | Column = "fan_id", model_name: str | Column = "model_name") -> Column:
    """``fan_id + '_' + model_name``; null when either part is null."""
    return F.concat(col(fan_id), F.lit("_"), col(model_name))


def stage_message(fan: str | Column = "fan_message", reply: str | Column = "chatter_message") -> Column:
    """Fan text, a space, reply text (nulls as empty), white space trimmed."""
    return unicode_trim(F.concat(F.coalesce(col(fan), F.lit("")), F.lit(" "), F.coalesce(col(reply), F.lit(""))))


def transcript_turn(fan: str | Column = "fan_message", reply: str | Column = "chatter_message") -> Column:
    """``Model: <reply>\\nFan: <fan text>``, nulls as empty, text unchanged."""
    return F.concat(
        F.lit("Model: "), F.coalesce(col(reply), F.lit("")), F.lit("\nFan: "), F.coalesce(col(fan), F.lit(""))
    )


def words(text: str | Column) -> Column:
    """Array of lower-cased words (maximal runs of Unicode letters)."""
    return F.regexp_extract_all(F.lower(col(text)), F.lit(WORD_PATTERN), 0)


def char_length(c: str | Column) -> Column:
    """Length in characters (code points)."""
    return F.char_length(col(c)).cast("bigint")


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\t", "\\t")
    return f"'{escaped}'"


def ordered_join(value: str, separator: str, order_by: list[str]) -> Column:
    """Aggregate: the group's ``value`` strings joined by ``separator`` in ``order_by`` order."""
    order = ", ".join(f"`{c}`" for c in order_by)
    return F.expr(f"listagg(`{value}`, {_sql_literal(separator)}) WITHIN GROUP (ORDER BY {order})")
