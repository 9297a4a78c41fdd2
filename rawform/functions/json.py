"""Reading typed values out of JSON documents, JVM-side.

Documents are parsed with ``from_json`` and a schema whose leaves are all strings.
A string leaf receives a JSON string's value unquoted and any other JSON value as its
compact JSON text, so integers that arrive as ``12``, ``"12"`` or ``" 12 "`` all reach
one cast, and nothing is silently turned into NULL by a type mismatch. ``from_json``
would write numbers anew and lose digits; :func:`parse_json` and :func:`exact` keep
their text. Each reader then applies one value rule:

* text     the leaf as it is; absent or JSON null gives NULL
* integer  a JSON integer, or a string holding an integer after stripping white space
* epoch    an integer counting seconds since 1970-01-01 UTC, as a timestamp
* decimal  a JSON number or numeric text

``strict`` readers make the query fail on a present value that breaks its rule;
``try_`` readers give NULL instead, and ``*_ok`` columns say whether a value passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rawform.functions.text import ustrip

DECIMAL_TYPE = "decimal(38,10)"

# A private-use character in front of a number that travels through the parser as a string.
NUMBER_MARK = "\ue000"
# A number outside of strings, with all that comes before it since the last one.
_NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+(?:[,}\]]|$))"
)
_PARSER = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def _marked(text: Column) -> Column:
    return F.regexp_replace(text, _NUMBER, f'$1"{NUMBER_MARK}$2"')


def exact(value: Column) -> Column:
    """A string leaf of :func:`parse_json` with its numbers as the document has them."""
    return F.regexp_replace(value, f'"?{NUMBER_MARK}([-+.0-9eE]+)"?', "$1")


def parse_json(text: Column, schema: str) -> Column:
    """``from_json`` that loses no digit: read its string leaves through :func:`exact`.
    A leaf that holds JSON itself can be parsed further with ``from_json`` before that."""
    return F.from_json(_marked(text), schema, _PARSER)


def parse_whole(text: Column, schema: str) -> Column:
    """:func:`parse_json` for a text that must be one complete JSON object: NULL if
    anything follows it, where ``from_json`` ignores the rest.

    The text is read as the first of two array elements. Only the second has an unmarked
    number, so it is in place exactly if the text ended where its object does.
    """
    end = f"{NUMBER_MARK}end"
    both = F.from_json(
        F.concat(F.lit("["), _marked(text), F.lit(f',{{"{end}":0}}]')),
        f"array<struct<{schema}, `{end}`: int>>",
        _PARSER,
    )
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1))[end] == 0), F.get(both, F.lit(0)))


def _fail(text: Column, field: str, kind: str) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"cannot read {field} as {kind}: "), F.coalesce(text, F.lit("NULL")))
    )


def try_integer(text: Column, dtype: str = "bigint") -> Column:
    """The integer in ``text`` after stripping white space, or NULL when there is none."""
    return ustrip(text).try_cast(dtype)


def integer_ok(text: Column, dtype: str = "bigint") -> Column:
    """True when ``text`` is NULL or holds an integer of ``dtype``'s range."""
    return text.isNull() | try_integer(text, dtype).isNotNull()


def read_integer(text: Column, field: str, dtype: str = "bigint") -> Column:
    """Strict integer: NULL stays NULL, anything that is not an integer fails the query."""
    value = try_integer(text, dtype)
    return F.when(text.isNotNull() & value.isNull(), _fail(text, field, dtype)).otherwise(value)


# Epoch seconds of the years 1 to 9999, the timestamps that every tool can show.
EPOCH_RANGE = (-62135596800, 253402300799)


def try_epoch(text: Column) -> Column:
    """The epoch seconds in ``text``, or NULL when there is no integer in range."""
    seconds = try_integer(text)
    return F.when(seconds.between(*EPOCH_RANGE), seconds)


def epoch_ok(text: Column) -> Column:
    return text.isNull() | try_epoch(text).isNotNull()


def read_epoch(text: Column, field: str) -> Column:
    """Strict epoch seconds to a UTC timestamp; 0 is 1970-01-01 00:00:00."""
    value = try_epoch(text)
    return F.timestamp_seconds(
        F.when(text.isNotNull() & value.isNull(), _fail(text, field, "epoch")).otherwise(value)
    )


def try_decimal(text: Column) -> Column:
    """DECIMAL(38,10) from a JSON number or numeric text, or NULL when it is neither."""
    return ustrip(text).try_cast(DECIMAL_TYPE)


def decimal_ok(text: Column) -> Column:
    return text.isNull() | try_decimal(text).isNotNull()


def read_decimal(text: Column, field: str) -> Column:
    value = try_decimal(text)
    return F.when(text.isNotNull() & value.isNull(), _fail(text, field, DECIMAL_TYPE)).otherwise(
        value
    )


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is one complete JSON value (duplicate keys allowed)."""
    end = f'{{"{NUMBER_MARK}end":0}}'
    both = F.from_json(
        F.concat(F.lit("["), _marked(text), F.lit(f",{end}]")), "array<string>", _PARSER
    )
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == end), F.lit(False))


def _by_value(number: Column) -> Column:
    """One text for all ways to write a JSON number: its digits without outer zeros and the
    power of ten of the last one."""
    plain = F.regexp_replace(number, "^-|[eE].*$", "")
    power = F.coalesce(F.regexp_extract(number, "[eE](.*)$", 1).try_cast("bigint"), F.lit(0))
    digits = F.ltrim(F.replace(plain, F.lit("."), F.lit("")), F.lit("0"))
    significant = F.rtrim(digits, F.lit("0"))
    behind_point = F.when(F.contains(plain, F.lit(".")), F.length(F.substring_index(plain, ".", -1)))
    last = power - F.coalesce(behind_point, F.lit(0)) + F.length(digits) - F.length(significant)
    sign = F.when(F.startswith(number, F.lit("-")), "-").otherwise("")
    return F.when(significant == "", "0").otherwise(F.concat(sign, significant, F.lit("e"), last))


def canonical_json(text: Column) -> Column:
    """A canonical rendering of a JSON document: keys sorted, white space removed and
    numbers written by value, so two documents are equal as JSON values exactly when
    their canonical texts are equal. Invalid JSON gives NULL."""
    before = F.regexp_extract_all(text, F.lit(_NUMBER), F.lit(1))
    numbers = F.regexp_extract_all(text, F.lit(_NUMBER), F.lit(2))
    marked = F.zip_with(
        before, numbers, lambda b, n: F.concat(b, F.lit(f'"{NUMBER_MARK}'), _by_value(n), F.lit('"'))
    )
    # Every match begins where the last one ended, so taking them out leaves the end.
    rest = F.regexp_replace(text, _NUMBER, "")
    return F.to_json(F.try_parse_json(F.concat(F.array_join(marked, ""), rest)))


def json_text_at(text: Column, path: Column) -> Column:
    """The JSON text of the value at ``path``, with its numbers as the document has them."""
    found = F.variant_get(F.try_parse_json(_marked(text)), path, "variant")
    return exact(F.to_json(found))


def json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: array, boolean, null, number, object or string."""
    head = F.substring(F.to_json(value), 1, 1)
    return (
        F.when(head == "{", "object")
        .when(head == "[", "array")
        .when(head == '"', "string")
        .when(head.isin("t", "f"), "boolean")
        .when(head == "n", "null")
        .otherwise("number")
    )


def field_present(doc: Column, field: str) -> Column:
    """True when the top-level object ``doc`` has the key ``field`` (its value may be null)."""
    return F.array_contains(F.json_object_keys(doc), F.lit(field))
