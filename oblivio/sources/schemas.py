"""Declared table schemas.

A subscription table can be declared in several forms: a JSON Schema document (the form the
services load), a list of columns with Spark type names, a struct written in code, or a record
class. Each becomes a :class:`DeclaredSchema`: ordered columns with a Spark type, an optional
format, and the roles the services need (the subject key and the personal columns). Only names,
types and roles take effect; ``required``, ``default`` and ``format`` of the JSON Schema form are
declared but do not change how files are read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Type names as written in each declared form, mapped to Spark SQL type names.
JSON_SCHEMA_TYPES = {"integer": "bigint", "string": "string", "number": "double", "boolean": "boolean"}
SPARK_TYPE_NAMES = {
    "LongType": "bigint",
    "IntegerType": "int",
    "StringType": "string",
    "TimestampType": "timestamp_ntz",
    "TimestampNTZType": "timestamp_ntz",
    "DateType": "date",
    "DoubleType": "double",
    "BooleanType": "boolean",
}
SCALA_TYPES = {"Long": "bigint", "Int": "int", "String": "string", "Double": "double", "Boolean": "boolean"}

_ALL_TYPES = {**JSON_SCHEMA_TYPES, **SPARK_TYPE_NAMES, **SCALA_TYPES}


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    spark_type: str
    fmt: str | None = None
    is_key: bool = False
    is_personal: bool = False


@dataclass(frozen=True)
class DeclaredSchema:
    columns: tuple[DeclaredColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key(self) -> str:
        keys = [c.name for c in self.columns if c.is_key]
        if len(keys) != 1:
            raise ValueError(f"a schema needs exactly one key column, found {keys}")
        return keys[0]

    @property
    def personal(self) -> list[str]:
        return [c.name for c in self.columns if c.is_personal]

    def text_struct(self) -> T.StructType:
        """Every column as nullable text, in declared order (how CSV files are scanned)."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.names])

    def struct(self) -> T.StructType:
        ddl = ", ".join(f"`{c.name}` {c.spark_type}" for c in self.columns)
        return T.StructType.fromDDL(ddl)


def _column(name, type_name, fmt=None, is_key=False, is_personal=False) -> DeclaredColumn:
    if type_name not in _ALL_TYPES:
        raise ValueError(f"unknown declared type {type_name!r} for column {name!r}")
    return DeclaredColumn(name, _ALL_TYPES[type_name], fmt, bool(is_key), bool(is_personal))


# The subscription table as its JSON Schema declares it: the customer id is the key, the family
# name, given name and address are personal, the subscription date stays text.
SUBSCRIPTION_SCHEMA = DeclaredSchema(
    (
        DeclaredColumn("IdentifiantClient", "bigint", is_key=True),
        DeclaredColumn("Nom", "string", is_personal=True),
        DeclaredColumn("Prenom", "string", is_personal=True),
        DeclaredColumn("Adresse", "string", is_personal=True),
        DeclaredColumn("DateDeSouscription", "string", fmt="date"),
    )
)


def schema_from_table(schema_columns: DataFrame, form: str) -> DeclaredSchema:
    """One declared form from a ``schema_columns`` table (schema_name, position, column_name,
    declared_type, format, is_key, is_personal). The table is configuration, a few rows per form,
    so it is collected."""
    rows = (
        schema_columns.filter(schema_columns.schema_name == form)
        .dropDuplicates(["position"])
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no columns declared for schema form {form!r}")
    return DeclaredSchema(
        tuple(
            _column(r.column_name, r.declared_type, r.format, r.is_key, r.is_personal)
            for r in rows
        )
    )


def schema_from_json_schema(text: str, key: str, personal: list[str]) -> DeclaredSchema:
    """A flat JSON Schema object: property order is column order, ``integer`` is bigint."""
    doc = json.loads(text)
    props = doc.get("properties", {})
    cols = []
    for name, spec in props.items():
        kind = spec.get("type")
        if isinstance(kind, list):
            kind = next(k for k in kind if k != "null")
        cols.append(_column(name, kind, spec.get("format"), name == key, name in personal))
    return DeclaredSchema(tuple(cols))


def schema_from_column_list(text: str, key: str, personal: list[str]) -> DeclaredSchema:
    """``{"columns": [{"name": ..., "type": "LongType"}, ...]}``."""
    doc = json.loads(text)
    return DeclaredSchema(
        tuple(
            _column(c["name"], c["type"], c.get("format"), c["name"] == key, c["name"] in personal)
            for c in doc["columns"]
        )
    )
