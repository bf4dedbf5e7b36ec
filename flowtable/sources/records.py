"""Delimited text lines as typed records. A malformed line is labelled or skipped and never stops a job."""

import dataclasses
import logging
import re
import typing
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from flowtable.functions.numbers import can_cast_without_overflow, number_pattern
from flowtable.functions.text import is_blank
from flowtable.plans.reuse import compute_once

logger = logging.getLogger(__name__)

Int32 = typing.NewType("Int32", int)
"""Marks a field of a record class as a 32-bit integer; a plain ``int`` has 64 bits."""

Schema = StructType | str | type
"""Columns and their types: a ``StructType``, DDL such as ``"name string, age int"``, or a dataclass."""

_FIELD_TYPES = {
    str: StringType(),
    Int32: IntegerType(),
    int: LongType(),
    float: DoubleType(),
}


def as_struct_type(schema: Schema) -> StructType:
    """Resolve any of the three ways to state a schema."""
    if isinstance(schema, StructType):
        return schema
    if isinstance(schema, str):
        return StructType.fromDDL(schema)
    hints = typing.get_type_hints(schema)
    names = [field.name for field in dataclasses.fields(schema)]
    unsupported = [name for name in names if hints[name] not in _FIELD_TYPES]
    if unsupported:
        raise TypeError(
            f"fields of {schema.__name__} must be str, Int32, int or float: {unsupported}"
        )
    return StructType([StructField(name, _FIELD_TYPES[hints[name]]) for name in names])


class LineCounts(NamedTuple):
    """How many lines of an input became records, and how many did not."""

    loaded: int
    skipped: int

    def logged(self, subject: str) -> "LineCounts":
        """Log the counts, as a warning if any line was skipped, and return them."""
        level = logging.WARNING if self.skipped else logging.INFO
        logger.log(
            level, "%s: loaded %d lines, skipped %d", subject, self.loaded, self.skipped
        )
        return self


@dataclasses.dataclass(frozen=True)
class RecordLayout:
    """How to read a record from the column ``line``. Fields are neither trimmed nor unquoted.

    One pattern checks the whole line. Each field is then cut out by an expression of its own, so a job pays only
    for the fields that it uses.

    Attributes:
        schema: The fields in order; strings and numbers.
        delimiter: The literal text between fields. Trailing empty fields count as missing.
        padded_numbers: Whether blanks may surround a number.
        extra_fields: Whether a line may have fields beyond the schema, which are then ignored.
        optional_fields: How many of the last fields may be missing; they are then null.
        non_empty: The string fields that must not be empty.
    """

    schema: Schema
    delimiter: str = ","
    padded_numbers: bool = False
    extra_fields: bool = True
    optional_fields: int = 0
    non_empty: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.delimiter:
            raise ValueError("the delimiter must not be empty")

    def check(self, lines: DataFrame) -> DataFrame:
        """Add each line's ``status`` and its typed fields, which are null unless the status is 'ok'.

        The status is the first that applies of 'blank', 'field_count', 'bad_number', 'empty_field' and 'ok'.
        """
        any_fields = [self._text_pattern] * len(self._fields)
        status = (
            F.when(self._is_record(), "ok")
            .when(F.col("line").isNull() | is_blank("line"), "blank")
            .when(~self._matches(any_fields), "field_count")
            .when(~self._has_types(non_empty=()), "bad_number")
            .otherwise("empty_field")
        )
        values = [
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in self._values().items()
        ]
        return compute_once(self._with_text(lines), status=status).select(
            *lines.columns, "status", *values
        )

    def parse(self, lines: DataFrame, keep_line: bool = False) -> DataFrame:
        """Replace ``line`` by the typed fields and skip malformed lines. Other columns stay."""
        others = [column for column in lines.columns if keep_line or column != "line"]
        values = [value.alias(name) for name, value in self._values().items()]
        return self._with_text(lines).filter(self._is_record()).select(*others, *values)

    def count_lines(self, lines: DataFrame) -> LineCounts:
        """Run a job that counts the well-formed and the malformed lines."""
        loaded, total = (
            self._with_text(lines)
            .agg(F.count_if(self._is_record()), F.count("*"))
            .first()
        )
        return LineCounts(loaded, total - loaded)

    @cached_property
    def _fields(self) -> list[StructField]:
        return as_struct_type(self.schema).fields

    @property
    def _required(self) -> int:
        return max(1, len(self._fields) - self.optional_fields)

    @property
    def _separator(self) -> str:
        """One character that is part of no field. A line feed stands in for a delimiter that is not such a one."""
        return self.delimiter if re.fullmatch(r"[^-+.0-9]", self.delimiter) else "\n"

    @property
    def _text_pattern(self) -> str:
        return f"[^{re.escape(self._separator)}]*+"

    def _with_text(self, lines: DataFrame) -> DataFrame:
        """Add the line with separators between its fields and none behind the last."""
        text = F.col("line")
        separator = F.lit(self._separator)
        if self._separator != self.delimiter:
            text = F.replace(text, F.lit(self.delimiter), separator)
        return compute_once(lines, _text=F.rtrim(text, separator))

    def _values(self) -> dict[str, Column]:
        values = {}
        for index, field in enumerate(self._fields):
            text = F.substring_index(
                F.substring_index("_text", self._separator, index + 1),
                self._separator,
                -1,
            )
            values[field.name] = F.when(self._has_field(index), text).try_cast(
                field.dataType
            )
        return values

    def _has_field(self, index: int) -> Column:
        if index < self._required:
            return F.lit(True)
        return F.substring_index("_text", self._separator, index) != F.col("_text")

    def _is_record(self) -> Column:
        needs_a_digit = any(
            isinstance(field.dataType, NumericType)
            for field in self._fields[: self._required]
        )
        return self._has_types(self.non_empty) & (needs_a_digit or ~is_blank("line"))

    def _has_types(self, non_empty: tuple[str, ...]) -> Column:
        condition = self._matches(
            [
                self._field_pattern(field, field.name in non_empty)
                for field in self._fields
            ]
        )
        for index, (field, value) in enumerate(
            zip(self._fields, self._values().values())
        ):
            if isinstance(
                field.dataType, NumericType
            ) and not can_cast_without_overflow(field.dataType):
                condition &= value.isNotNull() | ~self._has_field(index)
        return condition

    def _field_pattern(self, field: StructField, non_empty: bool) -> str:
        separator = re.escape(self._separator)
        if isinstance(field.dataType, StringType):
            return f"[^{separator}]++" if non_empty else self._text_pattern
        if isinstance(field.dataType, NumericType):
            padding = rf"[\x00-\x20&&[^{separator}]]*+" if self.padded_numbers else ""
            return padding + number_pattern(field.dataType) + padding
        raise TypeError(
            f"field {field.name!r} must be a string or a number, not {field.dataType}"
        )

    def _matches(self, patterns: list[str]) -> Column:
        separator = re.escape(self._separator)
        required = separator.join(patterns[: self._required])
        optional = "".join(
            rf"(?:\z|{separator}{pattern})" for pattern in patterns[self._required :]
        )
        end = rf"(?:\z|{separator})" if self.extra_fields else r"\z"
        return F.col("_text").rlike(rf"\A(?!\z){required}{optional}{end}")
