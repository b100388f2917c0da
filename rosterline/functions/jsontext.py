"""Reading loosely shaped JSON text through Spark's Variant type.

``from_json`` with a struct schema accepts a lone object as an array and nulls a whole
array of mixed elements, so member lists are parsed to Variant and read element by
element instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import _col, empty_strings

# The kinds a JSON value can have.
JSON_KINDS = ["object", "string", "number", "boolean", "null", "array"]

_END = "end of text"

# Strings, which are kept, and numbers outside them.
_TOKENS = r'''("(?:[^"\\]++|\\.)*+")|(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?![\w.+-])'''
_NUMBER = "\x01"  # begins a string that was a number; JSON strings can hold it only as an escape


def parse(text) -> Column:
    """Variant of JSON text; NULL for SQL NULL and for text that is not valid JSON.

    Spark's parser stops after the first value and ignores what follows. So the text is parsed
    as the first of two array items, and counts only if the second one comes out last.
    """
    both = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')))
    alone = (F.size(F.try_variant_get(both, "$", "array<variant>")) == 2) & (F.try_variant_get(both, "$[1]", "string") == _END)
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def keep_numbers(text) -> Column:
    """JSON text in which numbers are marked strings, so that parsing keeps all of their digits."""
    marked = F.regexp_replace(_col(text), _TOKENS, "$1\x02$2\x03")
    return F.replace(F.replace(F.replace(marked, F.lit("\x02\x03"), F.lit("")), F.lit("\x02"), F.lit('"\\u0001')), F.lit("\x03"), F.lit('"'))


def _unmarked(text: Column) -> Column:
    """Marked numbers as they were, alone or inside compact JSON text."""
    inside = F.regexp_replace(text, r'"\\u0001([^"]*+)"', "$1")
    return F.when(text.startswith(_NUMBER), F.substr(text, F.lit(2))).when(text.contains("\\u0001"), inside).otherwise(text)


def variant_array(value) -> Column:
    """The elements of a Variant JSON array; NULL when the value is not an array."""
    return F.try_variant_get(_col(value), "$", "array<variant>")


def array_items(text) -> Column:
    """The JSON text of each item of a JSON array, with numbers, order and repeated keys as they were."""
    marked = keep_numbers(text)
    texts = F.from_json(marked, "array<string>")
    # Paired up outside the function, or Spark would parse the whole array again for each item.
    values = F.coalesce(variant_array(parse(marked)), F.transform(texts, lambda _: F.lit(None).cast("variant")))

    def item(as_text, value):
        quoted = (F.schema_of_variant(value) == "STRING") & ~as_text.startswith(_NUMBER)
        return F.coalesce(F.when(quoted, F.to_json(value)).otherwise(_unmarked(as_text)), F.lit("null"))
    return F.zip_with(texts, values, item)


def field_text(element, key: str) -> Column:
    """Text of ``key`` in a JSON object element.

    Strings come back unchanged, numbers and booleans as their JSON text, objects and
    arrays as compact JSON text. NULL when the key is missing, the value is JSON null or
    the element is not an object. With repeated keys the last occurrence counts. Numbers keep their
    digits if the text went through ``keep_numbers``.
    """
    return _unmarked(F.try_variant_get(_col(element), f"$.{key}", "string"))


def kind(value) -> Column:
    """JSON kind of a Variant value: one of ``JSON_KINDS``."""
    schema = F.schema_of_variant(_col(value))
    return (F.when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when((schema == "STRING") & F.try_variant_get(_col(value), "$", "string").startswith(_NUMBER), "number")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .otherwise("number"))


def string_array(text) -> Column:
    """Items of a JSON array as text, order and repeats kept, JSON null items as NULL;
    an empty array for NULL, invalid or non-array text."""
    return F.coalesce(F.try_variant_get(parse(text), "$", "array<string>"), empty_strings())


def is_valid(text) -> Column:
    """True when set text is valid JSON (empty text is not)."""
    return parse(text).isNotNull()
