"""Expressions for model replies and saved profiles held as JSON text.

Parsing is strict (``try_parse_json``: double-quoted strings, no trailing
commas, no repeated keys).  A reply wrapped in a Markdown code fence is
parsed again without the fence.  Field types come from
``schema_of_variant``, so a number is never mistaken for text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import unicode_trim

# The six profile fields, in output order, and the marker for a field with no evidence.
PROFILE_FIELDS = [
    "demographics",
    "personal_details",
    "life_events",
    "personality_and_needs",
    "purchase_motivators",
    "communication_patterns",
]
MARKER = "Not mentioned"
MIN_FIELD_CHARS = 10

# An opening ``` or ```json line, the body, and a closing ``` line.
FENCE_PATTERN = r"(?s)^```(?:json)?[ \t]*\r?\n(.*?)[ \t\r\n]*```$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text: str | Column) -> Column:
    """The text parsed as a variant when it is a strict JSON object, else null.

    The parser stops at the end of the first value.  Text after it cannot be part of
    both a valid array and a valid object around it.
    """
    v = F.try_parse_json(col(text))
    in_array = F.try_parse_json(F.concat(F.lit("["), col(text), F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), col(text), F.lit("}")))
    whole = in_array.isNotNull() & in_object.isNotNull()
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & whole, v)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often later expressions use them.

    The optimizer would copy a parsed document into every expression about one of its fields.
    It does not copy what a generator returns.
    """
    made = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))).alias("_made")
    return df.select("*", made).select("*", "_made.*").drop("_made")


def unfenced(text: str | Column) -> Column:
    """The body of a fenced reply, or null when the text is not fenced."""
    t = col(text)
    return F.when(t.rlike(FENCE_PATTERN), F.regexp_extract(t, FENCE_PATTERN, 1))


def field_type(obj: str | Column, field: str) -> Column:
    """Variant type name of ``obj.field``: STRING, VOID for JSON null, null when absent."""
    return F.schema_of_variant(F.variant_get(col(obj), f"$.{field}", "variant"))


def field_string(obj: str | Column, field: str) -> Column:
    """``obj.field`` when it is a JSON string, else null."""
    return F.when(field_type(obj, field) == "STRING", F.variant_get(col(obj), f"$.{field}", "string"))


def field_acceptable(value: str | Column) -> Column:
    """A saved field is acceptable when blank, the marker in any case, or long enough (trimmed)."""
    t = unicode_trim(col(value))
    return (t == "") | (F.lower(t) == MARKER.lower()) | (F.char_length(t) >= MIN_FIELD_CHARS)


def profile_valid(obj: str | Column, fields: list[str] = PROFILE_FIELDS) -> Column:
    """All fields present, JSON strings, and acceptable."""
    checks = [
        (field_type(obj, f) == "STRING") & F.coalesce(field_acceptable(field_string(obj, f)), F.lit(False))
        for f in fields
    ]
    out = col(obj).isNotNull()
    for c in checks:
        out = out & F.coalesce(c, F.lit(False))
    return out


def fields_usable(obj: str | Column, fields: list[str] = PROFILE_FIELDS) -> Column:
    """No known field holds a number, boolean, array or object (absent and null are fine)."""
    out = col(obj).isNotNull()
    for f in fields:
        t = field_type(obj, f)
        out = out & (t.isNull() | t.isin("STRING", "VOID"))
    return out
