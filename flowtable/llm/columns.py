"""Helpers for selecting operator inputs, applying Arrow UDFs to text, and passing caller columns through."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.llm.arrays import BATCH_BYTES, slice_by_bytes


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def row_key(text: str, *other_cols: str) -> Column:
    """Hash the text and other columns into a 128-bit key that identifies rows across scans without an ID column."""
    values = F.struct(
        *(named(name).alias(f"c{index}") for index, name in enumerate(other_cols))
    )
    return F.unhex(F.md5(F.concat(F.to_json(values), sanitize_text(text))))


@dataclass(frozen=True)
class PassthroughColumns:
    """Input columns passed through an operator under temporary aliases to avoid name collisions."""

    names: Sequence[str]

    @property
    def aliases(self) -> list[str]:
        """Temporary column names used inside the operator."""
        return [f"_carried{index}" for index in range(len(self.names))]

    def select(self, df: DataFrame, **inputs: Column) -> DataFrame:
        """Select only the aliased passthrough columns and the operator's inputs."""
        passthrough_cols = [
            named(name).alias(alias) for name, alias in zip(self.names, self.aliases)
        ]
        return df.select(
            *passthrough_cols, *(column.alias(name) for name, column in inputs.items())
        )

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the passthrough columns under their original names, followed by the result columns."""
        result_names = {
            col_name.lower() for col_name in df.select(*result_cols).columns
        }
        pairs = [
            (name, alias)
            for name, alias in zip(self.names, self.aliases)
            if name.lower() not in result_names
        ]
        return df.select(
            *(F.col(alias).alias(name) for name, alias in pairs), *result_cols
        )


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute one value per text, calling ``func`` on about ``batch_bytes`` of whole texts at a time to bound memory."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, batch_bytes):
                yield func(batch[row_slice])

    return F.arrow_udf(map_batches, result_type)(text_col)
