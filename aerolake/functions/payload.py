"""Flattening of JSON answer bodies into flat records, with built-in expressions.

Flattening lifts members out of their containers:

* shallow: a member holding an object gives the object's members; a member
  holding an array of exactly one object gives that object's members; any
  other member stays under its own key;
* deep: as shallow, and members of the single array element that are objects
  give their own members instead.

Members keep document order, so a later key overwrites an earlier one.  A body
that is not a JSON object gives NULL.

Spark reads each level as ``map<string,string>``, which keeps order and repeated
keys but neither says whether a value was text nor keeps a number as written.
So the body is marked first: text ``"a"`` becomes ``"a="`` and a number ``1.50``
becomes ``"=1.50"``.  A value that ends in ``=`` is then text, and any other that
starts with ``=`` is a number.  Keys are marked like text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A string, or a number that is neither part of a longer token nor a key.
TOKEN = (
    r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    r"|(?<![\w.+-])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?![\w.+-]|\s*:)"
)
#: Key of the object that follows each body while it is parsed.
END = "!"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def members(text: Column) -> Column:
    """(key, value) of a marked object's members in document order; NULL for anything else."""
    return F.map_entries(F.from_json(text, "map<string,string>", STRICT))


def parse_object(body: Column) -> Column:
    """Marked top-level members of a body, or NULL when it is not a JSON object and nothing else.

    The parser stops after one value, so text behind an object would go unseen.
    The body is therefore read as the first of two array elements; the second has an
    unmarked key, which no body can contain.
    """
    marked = F.regexp_replace(body, TOKEN, '"$1=$2"')
    both = F.from_json(F.concat(F.lit("["), marked, F.lit(f',{{"{END}":null}}]')), "array<map<string,string>>", STRICT)
    whole = F.filter(F.array(both), lambda b: (F.size(b) == 2) & F.map_contains_key(F.get(b, F.lit(1)), END))
    return F.map_entries(F.get(F.get(whole, F.lit(0)), F.lit(0)))


def kind(value: Column) -> Column:
    """JSON type of a marked value: object, array, string, number, boolean or null."""
    return (
        F.when(value.isNull(), "null")
        .when(value.endswith("="), "string")
        .when(value.startswith("="), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def _is_object(value: Column) -> Column:
    return value.startswith("{") & ~value.endswith("=")


def _lift(member: Column) -> Column:
    """The members of a member's object, or the member itself."""
    return F.when(_is_object(member["value"]), members(member["value"])).otherwise(F.array(member))


def flat_entries(top: Column, deep: bool) -> Column:
    """Flattened (key, value) entries in document order, from parse_object's members."""

    def lift(member: Column) -> Column:
        value = member["value"]

        def only_object(elements: Column) -> Column:
            inner = members(F.get(elements, F.lit(0)))
            if deep:
                inner = F.flatten(F.transform(inner, _lift))
            return F.when((F.size(elements) == 1) & _is_object(F.get(elements, F.lit(0))), inner).otherwise(F.array(member))

        # An inner transform binds the parsed array, so that it is parsed once.
        lifted = F.transform(F.array(F.from_json(value, "array<string>", STRICT)), only_object)
        is_array = value.startswith("[") & ~value.endswith("=")
        return F.when(is_array, F.get(lifted, F.lit(0))).otherwise(_lift(member))

    return F.flatten(F.transform(top, lift))


def json_text(value: Column) -> Column:
    """A marked value as text: strings without quotes, all else as its JSON text."""
    nested = F.replace(F.regexp_replace(value, '"=([-+.0-9eE]+)"', "$1"), F.lit('="'), F.lit('"'))
    return (
        F.when(value.endswith("="), F.substring(value, F.lit(1), F.length(value) - 1))
        .when(value.startswith("="), F.substring(value, F.lit(2), F.length(value)))
        .otherwise(nested)
    )


def plain_key(key: Column) -> Column:
    """A key without its mark."""
    return F.substring(key, F.lit(1), F.length(key) - 1)


def flat_map(entries: Column) -> Column:
    """map<string,string> of flattened entries; the last entry of each key wins.

    `entries` must be a plain column, not an expression: it is read once per element.
    """
    last = F.filter(
        entries,
        lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda y: y["key"] == x["key"]),
    )
    return F.map_from_entries(F.transform(last, lambda x: F.struct(plain_key(x["key"]), json_text(x["value"]))))


def last_value(keys: Column, values: Column, name: str) -> Column:
    """The marked value of the first entry named `name`, NULL when absent.

    `keys` and `values` hold the flattened entries last first, as plain columns.
    """
    return F.get(values, (F.array_position(keys, F.lit(f"{name}=")) - 1).cast("int"))


def bind(value: Column, accepts: str, spark_type: str) -> tuple[Column, Column]:
    """A marked value in the type of its field, and whether the field accepts it.

    A missing value and JSON null are always accepted.  Whole numbers are
    integer literals in the range of `spark_type`; numbers are whole or
    fractional; text accepts strings and numbers, which keep their JSON text.
    """
    is_text, is_number = value.endswith("="), value.startswith("=") & ~value.endswith("=")
    if accepts == "text":
        return F.when(is_text | is_number, json_text(value)), value.isNull() | is_text | is_number
    bound = F.when(is_number, F.substring(value, F.lit(2), F.length(value)).try_cast(spark_type))
    if accepts == "number":
        return bound, value.isNull() | is_number
    if accepts == "whole":
        whole = is_number & value.rlike("^=-?[0-9]+$") & bound.isNotNull()
        return bound, value.isNull() | whole
    raise ValueError(accepts)
