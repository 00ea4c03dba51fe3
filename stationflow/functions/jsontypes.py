"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` keeps JSON types (string, integer, decimal, double, null,
object, array), which ``from_json`` loses: it silently turns a number into
text for a string field, and cannot tell an absent key from a null one.
Reading a parsed document as a struct whose fields are VARIANT keeps both
distinctions: an absent key is a SQL null, a JSON null is a VARIANT null, and
``schema_of_variant`` names the JSON type of a present value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """JSON text to VARIANT; null when the text is null or not one valid JSON value.

    Spark's parser stops after the first value of a text. The text is therefore
    parsed as the first of two members of a list, the second being a checksum of the
    text. Whatever follows the value, be it the list's own end, either breaks
    the list or takes the second place.
    """
    check = F.xxhash64(text)
    listed = F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]"))
    members = F.try_variant_get(F.try_parse_json(listed), "$", "array<variant>")
    closed = F.try_variant_get(F.get(members, 1), "$", "bigint") == check
    return F.when((F.size(members) == 2) & closed, F.get(members, 0))


def type_name(v: Column) -> Column:
    """JSON type of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null), OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True for a present JSON null; false for a value or an absent key."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def keep_if(keep: Column, columns: list[Column]) -> Column:
    """A generator giving one row of ``columns`` where ``keep`` holds and none elsewhere.

    Used as ``df.select(keep_if(cond, cols))`` instead of ``filter(cond)`` on
    parsed JSON: the optimizer pushes a filter below the projection that
    parses the text and substitutes the parse into every use, so the text
    would be parsed once per condition. A generator is not pushed through,
    so each row is parsed and tested once.
    """
    return F.inline(F.when(keep, F.array(F.struct(*columns))))
