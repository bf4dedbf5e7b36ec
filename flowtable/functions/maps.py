"""Map column helpers with last-write-wins semantics, regardless of ``spark.sql.mapKeyDedupPolicy``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, let


def map_from_writes(entries: ColumnOrName, key: str, value: str) -> Column:
    """Build a map from an array of structs ordered oldest first.

    ``key`` and ``value`` name the struct fields. The last entry for a key wins, even if its value is null.
    Null entries and null keys are ignored. Deduplication uses a single sort, so it scales to long arrays.
    """

    def with_position(entry: Column, position: Column) -> Column:
        return F.struct(
            entry[key].alias("key"),
            position.alias("position"),
            entry[value].alias("value"),
        )

    def get_latest_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, i + 1)["key"]
            ),
        )

    valid_entries = F.filter(
        F.transform(entries, with_position), lambda entry: entry["key"].isNotNull()
    )
    latest_entries = let(F.sort_array(valid_entries), get_latest_per_key)
    return F.map_from_entries(
        F.transform(latest_entries, lambda entry: entry.dropFields("position"))
    )


def put_all(entries: ColumnOrName, updates: ColumnOrName) -> Column:
    """Upsert the map ``updates`` into ``entries``, overwriting matching keys."""
    unchanged_entries = F.map_filter(
        entries, lambda key, _: ~F.array_contains(F.map_keys(updates), key)
    )
    return F.map_concat(unchanged_entries, updates)


def filter_values(
    entries: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the map entries whose value satisfies ``predicate``."""
    return F.map_filter(entries, lambda _, value: predicate(value))
