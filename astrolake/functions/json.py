"""Strict JSON checks on landed text, built on Spark's VARIANT type.

``try_parse_json`` tolerates text after the first complete value, so an object is only
accepted when the text, trimmed of JSON white space, also starts with an opening brace
and ends with the closing one (an array: brackets). Checking the brackets is far cheaper
than asking for the schema of the whole parsed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space allowed around a JSON value.
JSON_SPACE = " \t\r\n"


def _framed(text: Column, first: str, last: str) -> Column:
    core = F.btrim(text, F.lit(JSON_SPACE))
    return core.startswith(first) & core.endswith(last)


def strict_json(text: Column | str) -> Column:
    """The text parsed to VARIANT when it is exactly one JSON value, else NULL.

    The parser stops after the first value and ignores what follows. Inside an array with an
    end mark, anything that follows breaks the array or moves the mark.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"#end"]')))
    return _single(whole)


def _single(whole: Column) -> Column:
    marked = F.try_variant_get(whole, "$[1]", "string") == "#end"
    return F.when(marked & F.try_variant_get(whole, "$[2]", "variant").isNull(), F.try_variant_get(whole, "$[0]", "variant"))


def is_object_text(text: Column | str, parsed: Column) -> Column:
    """True when ``parsed`` (the text's VARIANT) is exactly one JSON object."""
    return parsed.isNotNull() & _framed(_col(text), "{", "}")


def json_object(text: Column | str) -> Column:
    """The text parsed to VARIANT when it is exactly one JSON object, else NULL."""
    t = _col(text)
    v = strict_json(t)
    return F.when(is_object_text(t, v), v)


def json_array(text: Column | str) -> Column:
    """The text parsed to VARIANT when it is exactly one JSON array, else NULL."""
    t = _col(text)
    v = strict_json(t)
    return F.when(v.isNotNull() & _framed(t, "[", "]"), v)


def parse_once(df, text: str, out: str):
    """Adds ``out``: column ``text`` parsed to VARIANT (NULL when it does not parse).

    The parse sits behind a one-element generator, which filters cannot be pushed
    through, so later predicates and field lookups reuse one parse per row instead of
    each inlining its own.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"#end"]')))
    once = df.select("*", F.inline(F.array(F.struct(marked.alias("_whole")))))
    return once.select("*", F.inline(F.array(F.struct(_single(F.col("_whole")).alias(out))))).drop("_whole")


def json_text(v: Column, path: str) -> Column:
    """A field as text when it is a JSON string, else NULL."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, path, "string"))


def json_scalar_text(v: Column, path: str) -> Column:
    """A field's value as text: strings as they are, numbers and booleans as written."""
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    return F.when(kind.isin("OBJECT", "ARRAY", "VOID") | kind.startswith("OBJECT")
                  | kind.startswith("ARRAY"), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(v, path, "string"))


def object_reason(text: Column | str, id_path: str = "$.id", parsed: Column | None = None) -> Column:
    """Why a landed line cannot enter bronze: ``empty``, ``malformed``, ``no_id`` or NULL.

    Pass the text's VARIANT from :func:`parse_once` as ``parsed`` for large tables; otherwise
    each case parses the text anew.
    """
    t = _col(text)
    v = strict_json(t) if parsed is None else parsed
    ident = json_text(v, id_path)
    return (
        F.when(t.isNull() | (F.btrim(t, F.lit(JSON_SPACE + "\f\u000b")) == ""), F.lit("empty"))
        .when(~is_object_text(t, v), F.lit("malformed"))
        .when(ident.isNull() | (ident == ""), F.lit("no_id"))
    )
