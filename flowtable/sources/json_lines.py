"""Strict parsing of JSON documents stored one per row in the ``line`` column. Malformed lines never fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.functions import strict_json
from flowtable.plans.reuse import compute_once
from flowtable.plans.sizing import repartition_small_input
from flowtable.sources.records import Schema, as_struct_type


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parse ``outcome`` and, for objects, the sorted names of its top-level ``members``.

    The outcome is 'object', 'other' for an array, or 'error' for anything else, including bare scalars.
    """
    outcome = (
        F.when(F.col("_members").isNotNull(), "object")
        .when(strict_json.is_array("line"), "other")
        .otherwise("error")
    )
    members = strict_json.member_names("_members")
    return _with_members(lines).select(
        *lines.columns, outcome.alias("outcome"), members.alias("members")
    )


def filter_json_objects(lines: DataFrame) -> DataFrame:
    """Return the lines that consist of exactly one JSON object, unchanged."""
    return (
        _with_members(lines, [])
        .filter(F.col("_members").isNotNull())
        .select(*lines.columns)
    )


def parse_objects(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse each JSON object into a row with the given schema, skipping all other lines.

    Missing members and type mismatches become null, so ``"age": "7"`` is not coerced to an integer. Names are
    case-sensitive, and duplicate members resolve to the last value.
    """
    fields = as_struct_type(schema)
    members = F.col("_members")
    columns = [
        strict_json.typed_value(members[field.name], field.dataType).alias(field.name)
        for field in fields
    ]
    return (
        _with_members(lines, fields.names).filter(members.isNotNull()).select(*columns)
    )


def infer_member_types(lines: DataFrame) -> DataFrame:
    """Infer the common type (``kind``) of each top-level ``member`` from its non-null values.

    A mix of integers and fractional values widens to 'number'. Other mixed types and all-null members fall back to
    'string'. Every line is scanned, and the result is a DataFrame, so the number of distinct members is not limited.
    """
    entries = _with_members(lines).select(
        F.explode("_members").alias("member", "value")
    )
    member_types = entries.select(
        "member", strict_json.value_kind("value").alias("kind")
    ).distinct()
    observed_types = F.sort_array(F.collect_set("kind"))
    common_type = (
        F.when(F.size(observed_types) == 1, F.get(observed_types, 0))
        .when(observed_types == F.lit(["integer", "number"]), "number")
        .otherwise("string")
    )
    return member_types.groupBy("member").agg(common_type.alias("kind"))


def _with_members(
    lines: DataFrame, member_names: Sequence[str] | None = None
) -> DataFrame:
    parsed = strict_json.parse_object("line", member_names)
    return compute_once(
        repartition_small_input(lines),
        _parsed=parsed,
        _members=strict_json.object_members("_parsed"),
    )
