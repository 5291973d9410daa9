"""Read the declared fields of many answer bodies, in Arrow batches.

The rules of flattening are those of `payload`, which gives whole flat records.
Here only some fields of each body are wanted, and one pass of the json module
over a body is several times cheaper than picking them from its record.
"""

from __future__ import annotations

import json

import pyarrow as pa

#: Bodies that are held as Python objects at once.
SLICE = 1000


class Number(str):
    """A JSON number as it was written."""

    __slots__ = ()


class Whole(Number):
    """A JSON number without fraction and exponent."""

    __slots__ = ()


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Objects become tuples of (key, value), which keeps order and repeated keys; arrays are lists.
_read = json.JSONDecoder(object_pairs_hook=tuple, parse_float=Number, parse_int=Whole, parse_constant=_refuse).decode


def flat_record(body: str | None, deep: bool) -> dict | None:
    """The flattened members of a body, or None when it is not a JSON object and nothing else."""
    try:
        members = _read(body) if body else None
    except (ValueError, RecursionError):
        return None
    if type(members) is not tuple:
        return None
    flat: dict = {}
    for key, value in members:
        if type(value) is tuple:
            flat.update(value)
        elif type(value) is list and len(value) == 1 and type(value[0]) is tuple:
            for name, inner in value[0]:
                if deep and type(inner) is tuple:
                    flat.update(inner)
                else:
                    flat[name] = inner
        else:
            flat[key] = value
    return flat


def _whole(value: object, kind: pa.DataType) -> int | None:
    """A whole number in the range of its column."""
    if type(value) is not Whole or len(value) > 4000:  # longer ones Python refuses to read
        return None
    number, limit = int(value), 1 << (kind.bit_width - 1)
    return number if -limit <= number < limit else None


def _text(value: object) -> str | None:
    """Text, or a number as written.  Half of a surrogate pair, which no column can hold, becomes `?`."""
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


_NOTHING = type(None)
_ACCEPTED = {"text": {str, Number, Whole, _NOTHING}, "number": {Number, Whole, _NOTHING}, "whole": {Whole, _NOTHING}}


def _column(given: tuple, accepts: str, kind: pa.DataType) -> pa.Array:
    """Values in the type of their column; null where they do not fit."""
    if _ACCEPTED[accepts].issuperset(map(type, given)):
        try:
            return pa.array(given, pa.string()).cast(kind)
        except (pa.ArrowInvalid, UnicodeEncodeError):
            pass  # some value is out of range: take them one by one
    if accepts == "text":
        return pa.array([_text(v) for v in given], kind)
    if accepts == "number":
        return pa.array([float(v) if isinstance(v, Number) else None for v in given], kind)
    return pa.array([_whole(v, kind) for v in given], kind)


def read_fields(bodies: pa.Array, fields: dict[str, tuple[str, pa.DataType]], deep: bool) -> list[pa.Array]:
    """One column for each of `fields` (what it accepts, and its type), and whether the body is an object that fits all of them.

    A field accepts `text` (numbers too, as written), a `number` or a `whole` number.
    What is missing or null always fits; what does not fit is null.
    """
    rows, fits = [], []
    for body in bodies.to_pylist():
        record = flat_record(body, deep)
        fits.append(record is not None)
        rows.append(tuple(map((record or {}).get, fields)))
    columns = []
    for given, (accepts, kind) in zip(zip(*rows, strict=True), fields.values(), strict=True):
        column = _column(given, accepts, kind)
        if column.null_count != given.count(None):
            fits = [fit and (value is None or real) for fit, value, real in zip(fits, given, column.is_valid().to_pylist(), strict=True)]
        columns.append(column)
    return [*columns, pa.array(fits, pa.bool_())]
