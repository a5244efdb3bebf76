"""Table definitions: columns, validation rules, defaults, unique keys and foreign keys."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, isnull, lower, octet_length
from pyspark.sql.types import StructField, StructType

from tillroll.sources.literals import to_struct_type

# Sentinel default value that resolves to the job timestamp.
NOW = object()


@dataclass(frozen=True)
class Rule:
    """A validation rule for individual column values. Nulls violate only the 'required' rule."""

    kind: str
    broken_by: Callable[[Column], Column]


REQUIRED = Rule("required", isnull)
NOT_NEGATIVE = Rule("range", lambda value: value < 0)


def in_range(min_value: int, max_value: int) -> Rule:
    """Require a number between ``min_value`` and ``max_value``, inclusive."""
    return Rule("range", lambda value: ~value.between(min_value, max_value))


def max_whole_digits(digits: int) -> Rule:
    """Limit the number of digits before the decimal point."""
    return Rule("range", lambda value: F.abs(value) >= 10**digits)


def max_characters(max_length: int) -> Rule:
    """Limit a string to ``max_length`` Unicode code points."""
    return Rule("length", lambda value: char_length(value) > max_length)


def max_bytes(max_length: int) -> Rule:
    """Limit a string to ``max_length`` bytes in UTF-8."""
    return Rule("length", lambda value: octet_length(value) > max_length)


def matches(pattern: str) -> Rule:
    """Require the value, cast to a string, to fully match a regular expression."""
    return Rule(
        "pattern", lambda value: ~value.cast("string").rlike(rf"\A(?:{pattern})\z")
    )


def one_of(*allowed: str) -> Rule:
    """Require an exact match with one of the allowed values."""
    return Rule("enum", lambda value: ~value.isin(*allowed))


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies if the column is omitted; ``stamped`` marks a last-modified column."""

    name: str
    type: str
    comment: str
    rules: tuple[Rule, ...] = ()
    default: object = None
    stamped: bool = False


@dataclass(frozen=True)
class Unique:
    """A unique constraint on a column's non-null values."""

    column: str
    ignore_case: bool = False

    def value(self) -> Column:
        """Return the expression used to compare values, lowercased if ``ignore_case`` is set."""
        return lower(self.column) if self.ignore_case else col(self.column)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: every non-null value of the column must match an ID in the parent table.

    Deleting a referenced parent row or changing its ID cascades to the child rows if ``cascade`` is set, and is
    rejected otherwise.
    """

    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the ID, optionally a ``primary`` key and auto-increment (``numbered``)."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    primary: bool = False
    numbered: bool = False
    unique: tuple[Unique, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def id(self) -> str:
        """The name of the ID column, which is always the first column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The names of all columns, in order."""
        return [field.name for field in self.fields]

    @property
    def keys(self) -> tuple[Unique, ...]:
        """The primary key, if any, and the unique keys."""
        return (Unique(self.id), *self.unique) if self.primary else self.unique

    def struct(self) -> StructType:
        """Return the Spark schema, including column comments."""
        parsed_schema = to_struct_type(
            ", ".join(f"{field.name} {field.type}" for field in self.fields)
        )
        return StructType(
            [
                StructField(
                    f.name,
                    parsed_schema[f.name].dataType,
                    metadata={"comment": f.comment},
                )
                for f in self.fields
            ]
        )

    def keeping_rules(self, predicate: Callable[[Field, Rule], bool]) -> "Table":
        """Return a copy of the table with only the column rules that satisfy ``predicate``."""
        fields = (
            replace(f, rules=tuple(rule for rule in f.rules if predicate(f, rule)))
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))


Schema = Mapping[str, Table]


def build_schema(*tables: Table) -> Schema:
    """Build a schema keyed by table name, dropping foreign keys that reference tables outside it."""
    names = {table.name for table in tables}
    return {
        table.name: replace(
            table,
            foreign_keys=tuple(fk for fk in table.foreign_keys if fk.parent in names),
        )
        for table in tables
    }


def dependency_levels(schema: Schema) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, so that each group depends only on earlier groups."""
    sorter = TopologicalSorter(
        {name: {fk.parent for fk in t.foreign_keys} for name, t in schema.items()}
    )
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        yield [schema[name] for name in sorted(ready)]
        sorter.done(*ready)


def get_referencing_keys(schema: Schema, parent: str) -> list[tuple[Table, ForeignKey]]:
    """Return a (child table, foreign key) pair for each foreign key that references ``parent``."""
    return [
        (table, fk)
        for table in schema.values()
        for fk in table.foreign_keys
        if fk.parent == parent
    ]
