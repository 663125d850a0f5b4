"""Parse and validate raw columns, retaining invalid rows for quarantine."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from brewtally.session import materialize


@dataclass(frozen=True)
class ColumnRule:
    """Parsing and validation rule for a single column.

    A non-null value is invalid if `parse` returns null for it, and a null value is invalid only
    if the column is `required`. A `lenient` rule never rejects a row.
    """

    parse: Callable[[Column], Column] | None = None
    required: bool = False
    lenient: bool = False


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns without letting downstream filters recompute them.

    Predicate pushdown inlines a computed column's expression into the filter, evaluating it twice.
    Emitting the columns from a single-row generator acts as a pushdown barrier.
    """
    if not columns:
        return rows
    values = struct(*(column.alias(name) for name, column in columns.items()))
    packed = rows.withColumn("_values", array(values))
    return packed.select("*", inline_outer("_values")).drop("_values")


class RowValidation:
    """Validate raw rows against per-column rules. Adds no shuffle and supports streaming."""

    def __init__(self, rows: DataFrame, rules: Mapping[str, ColumnRule]):
        self._raw = rows
        self._rules = rules
        self._parsed = {
            name: f"_parsed_{name}" for name, rule in rules.items() if rule.parse
        }

    @cached_property
    def _rows(self) -> DataFrame:
        parsed_columns = {
            alias: self._rules[name].parse(col(name))
            for name, alias in self._parsed.items()
        }
        return evaluate_once(self._raw, parsed_columns)

    def parse_once(self) -> None:
        """Materialize the parsed rows. Call this before multiple downstream branches read them."""
        self._rows = materialize(self._rows)

    @cached_property
    def _faults(self) -> dict[str, Column]:
        strict_columns = sorted(
            name for name, rule in self._rules.items() if not rule.lenient
        )
        return {name: self._fault(name) for name in strict_columns}

    @cached_property
    def _any_fault(self) -> Column:
        return reduce(operator.or_, self._faults.values(), lit(False))

    def _fault(self, name: str) -> Column:
        is_null = isnull(self._parsed.get(name, name))
        return is_null if self._rules[name].required else is_null & isnotnull(name)

    def _typed(self, rows: DataFrame) -> DataFrame:
        renames = {alias: name for name, alias in self._parsed.items()}
        return rows.drop(*self._parsed).withColumnsRenamed(renames)

    @cached_property
    def accepted(self) -> DataFrame:
        """Valid rows, with raw values replaced by parsed values."""
        return self._typed(self._rows.filter(~self._any_fault))

    @cached_property
    def rejected(self) -> DataFrame:
        """Invalid rows, with their raw values and a sorted `bad_columns` array."""
        bad_columns = array(
            *(when(is_invalid, name) for name, is_invalid in self._faults.items())
        )
        invalid_df = self._rows.filter(self._any_fault)
        return invalid_df.withColumn("bad_columns", array_compact(bad_columns)).drop(
            *self._parsed.values()
        )

    @cached_property
    def marked(self) -> DataFrame:
        """All rows, parsed where possible, with an `is_rejected` flag."""
        return self._typed(self._rows.withColumn("is_rejected", self._any_fault))
