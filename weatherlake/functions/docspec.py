"""Declarative document specs and the column expressions generated from them.

A feed's document shape is written once as a tree of spec nodes.  From that
tree this module generates, as plain Spark column expressions over a VARIANT:

* ``conforms(spec, v)``  - does a parsed document fit the shape (required
  fields present and non-null, typed strings are JSON strings, typed numbers
  are JSON numbers or numeric text, lists are arrays, open objects are objects);
* ``project(spec, v, names)`` - the document restricted to the shape: undeclared
  keys dropped, numbers as doubles, absent optional fields as null, open
  objects kept whole, keys in ``"wire"`` or ``"raw"`` spelling.

Everything runs inside the JVM; no Python touches a document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherlake.functions.json_values import as_double

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


class Node:
    """A spec node."""


@dataclass(frozen=True)
class Str(Node):
    """A JSON string."""


@dataclass(frozen=True)
class Num(Node):
    """A number: a JSON number or numeric text, stored as a double."""


@dataclass(frozen=True)
class Field:
    wire: str
    node: Node
    raw: str | None = None
    optional: bool = False

    def name(self, naming: str) -> str:
        return self.wire if naming == "wire" or self.raw is None else self.raw


@dataclass(frozen=True)
class Obj(Node):
    """An object with declared fields; other keys are dropped."""
    fields: tuple[Field, ...]


@dataclass(frozen=True)
class Arr(Node):
    """A list whose elements all fit ``elem``."""
    elem: Node


@dataclass(frozen=True)
class Open(Node):
    """Any JSON object, passed through whole and unrenamed."""


@dataclass(frozen=True)
class FreeKeys(Node):
    """An object with arbitrary keys whose values are strings or lists of ``items``."""
    items: Node


def obj(*fields: Field) -> Obj:
    return Obj(tuple(fields))


def field(wire: str, node: Node, raw: str | None = None, optional: bool = False) -> Field:
    return Field(wire, node, raw, optional)


def _child(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def is_object(v: Column) -> Column:
    """Whether ``v`` is a JSON object, found without copying its values.  Never NULL."""
    return F.try_variant_get(v, "$", "struct<`is object`:string>").isNotNull()


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    numeric_text = (kind == F.lit("STRING")) & as_double(F.try_variant_get(v, "$", "string")).isNotNull()
    return F.coalesce(kind.rlike(NUMERIC_TYPES) | numeric_text, F.lit(False))


def _is_null(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def conforms(node: Node, v: Column) -> Column:
    """BOOLEAN column: does variant ``v`` fit ``node``?  Never NULL."""
    if isinstance(node, Str):
        return _is_string(v)
    if isinstance(node, Num):
        return _is_number(v)
    if isinstance(node, Open):
        return is_object(v)
    if isinstance(node, Arr):
        elem = node.elem
        return F.coalesce(F.forall(_as_array(v), lambda e: conforms(elem, e)), F.lit(False))
    if isinstance(node, FreeKeys):
        items = node.items
        return F.coalesce(
            F.forall(F.map_values(_as_map(v)),
                     lambda x: _is_string(x) | conforms(Arr(items), x)),
            F.lit(False))
    if isinstance(node, Obj):
        check = is_object(v)
        for f in node.fields:
            child = _child(v, f.wire)
            ok = conforms(f.node, child)
            check = check & ((_is_null(child) | ok) if f.optional else ok)
        return check
    raise TypeError(node)


def project(node: Node, v: Column, naming: str = "raw") -> Column:
    """The part of variant ``v`` that ``node`` declares, as a typed column."""
    if isinstance(node, Str):
        return F.try_variant_get(v, "$", "string")
    if isinstance(node, Num):
        return as_double(F.try_variant_get(v, "$", "string"))
    if isinstance(node, Open):
        return v
    if isinstance(node, Arr):
        elem = node.elem
        return F.transform(_as_array(v), lambda e: project(elem, e, naming))
    if isinstance(node, FreeKeys):
        items = Arr(node.items)
        return F.transform_values(
            _as_map(v),
            lambda k, x: F.when(_is_string(x), x).otherwise(
                F.to_variant_object(project(items, x, naming))))
    if isinstance(node, Obj):
        return F.struct(*[project(f.node, _child(v, f.wire), naming).alias(f.name(naming))
                          for f in node.fields])
    raise TypeError(node)


def to_json_text(col: Column) -> Column:
    """JSON text of a projected document, writing absent optional fields as null."""
    return F.to_json(col, {"ignoreNullFields": "false"})
