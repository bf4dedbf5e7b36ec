"""Hot key detection and salting to mitigate data skew."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.columns import match
from flowtable.plans.sizing import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_ROWS = 5_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, stored as 64-bit hashes grouped by their number of salt buckets.

    They only affect partitioning. A missed key or a hash collision hurts performance but never changes a result.
    """

    keys: Sequence[str]
    hashes_by_pieces: dict[int, list[int]]
    salt: str

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], salt: str = "_salt") -> "HotKeys":
        """Estimate from a sample which keys have more rows than half of an average shuffle partition."""
        hashes = (
            df.select(*keys)
            .sample(_SAMPLE_FRACTION, seed=0)
            .select(F.xxhash64(*keys).alias("hash"))
        )
        counts = (
            hashes.rollup("hash")
            .count()
            .filter(F.col("count") >= _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION)
        )
        # At most this many keys can each exceed half of an average partition.
        max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
        top_counts = dict(
            counts.orderBy(F.desc("count")).limit(max_hot_keys + 1).collect()
        )
        skew_threshold = top_counts.pop(None, 0) / max_hot_keys
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in top_counts.items():
            if count > skew_threshold:
                # Salt buckets are hash partitioned, so an even distribution needs several times the minimum number.
                hashes_by_bucket_count[
                    4 * 2 ** math.ceil(math.log2(count / skew_threshold))
                ].append(key_hash)
        return cls(keys, dict(hashes_by_bucket_count), salt)

    @property
    def salt_columns(self) -> list[str]:
        """The extra join keys for a salted join; empty if there are no hot keys."""
        return [self.salt] if self.hashes_by_pieces else []

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of the key's salt buckets.

        The salt is derived from the row's content and input partition ID, so duplicate rows are distributed too,
        and a retried task assigns the same salts.
        """
        if not self.hashes_by_pieces:
            return df
        hashable = [
            name
            for name, data_type in df.dtypes
            if "map<" not in data_type and "variant" not in data_type
        ]
        bucket = F.pmod(F.hash(F.spark_partition_id(), *hashable), self._pieces())
        return df.withColumn(self.salt, F.when(self._pieces() > 1, bucket).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt bucket."""
        if not self.hashes_by_pieces:
            return df
        return df.withColumn(
            self.salt, F.explode(F.sequence(F.lit(0), self._pieces() - 1))
        )

    def _pieces(self) -> Column:
        return match(F.xxhash64(*self.keys), self.hashes_by_pieces, default=1)
