"""Byte encodings for the cells of wide-column tables. Invalid bytes decode to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType

from flowtable.functions.columns import ColumnOrName, as_column


def to_bytes(value: ColumnOrName, data_type: DataType) -> Column:
    """Encode a string as UTF-8, or a signed 32-bit integer as four big-endian bytes."""
    value = as_column(value)
    if isinstance(data_type, StringType):
        return value.cast("binary")
    if isinstance(data_type, IntegerType):
        return F.unhex(F.lpad(F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    raise TypeError(f"cells hold strings and 32-bit integers, not {data_type}")


def from_bytes(value: ColumnOrName, data_type: DataType) -> Column:
    """Decode the output of :func:`to_bytes`. Also accepts manually entered integers of one to three ASCII digits."""
    value = as_column(value)
    text = value.cast("string")
    if isinstance(data_type, StringType):
        return F.try_validate_utf8(text)
    if isinstance(data_type, IntegerType):
        unsigned = F.conv(F.hex(F.substring(value, 1, 4)), 16, 10).cast("long")
        signed = F.shiftright(F.shiftleft(unsigned, 32), 32).cast("int")
        return F.when(F.length(value) == 4, signed).when(
            text.rlike(r"\A[0-9]{1,3}\z"), text.try_cast("int")
        )
    raise TypeError(f"cells hold strings and 32-bit integers, not {data_type}")
