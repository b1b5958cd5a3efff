"""Skew-aware lookup joins that broadcast the lookup table or salt hot keys."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from scoresheet.sources.storage import cached, materialize_with_metrics

BROADCAST_BYTES = 64 << 20
# A key is hot if it has more than 1 / NUM_SALT_BUCKETS of all rows, so there are always fewer
# than NUM_SALT_BUCKETS hot keys.
NUM_SALT_BUCKETS = 256
_BROADCAST_TASKS = 4
_PARTITION_ROWS = 1 << 20
_ROW_OVERHEAD_BYTES = 48
_SLOT_BYTES = 8
_FIXED_WIDTH_TYPES = (
    NullType,
    BooleanType,
    IntegralType,
    FloatType,
    DoubleType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes, including nested data."""
    if isinstance(kind, _FIXED_WIDTH_TYPES):
        data_bytes = F.lit(0)
    elif isinstance(kind, DecimalType):
        data_bytes = F.lit(2 * _SLOT_BYTES)
    elif isinstance(kind, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(_SLOT_BYTES).cast("long"),
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        data_bytes = key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    elif isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    else:
        raise TypeError(f"cannot measure a column of type {kind.simpleString()}")
    return F.coalesce(data_bytes.cast("long"), F.lit(0)) + _SLOT_BYTES


def _total_bytes(values: DataFrame) -> Column:
    row_bytes = sum(
        _estimate_value_bytes(values[field.name], field.dataType)
        for field in values.schema
    )
    return F.zeroifnull(F.sum(row_bytes + _ROW_OVERHEAD_BYTES))


def fits_in_broadcast(values: DataFrame) -> bool:
    """Check whether the estimated total size of ``values`` is within ``BROADCAST_BYTES``."""
    return values.agg(_total_bytes(values)).first()[0] <= BROADCAST_BYTES


@dataclass(frozen=True)
class LookupJoin:
    """A join strategy chosen once from the data and reused across joins.

    The lookup table is broadcast only if its estimated size fits ``BROADCAST_BYTES``. Otherwise
    both sides are shuffled, and each hot key is salted across ``NUM_SALT_BUCKETS`` buckets.
    ``repeated`` forces a sort-merge join even where Spark would choose a broadcast.
    """

    broadcast: bool
    hot_keys: tuple[str | int, ...] = ()
    repeated: bool = False

    @classmethod
    def measure(cls, values: DataFrame, key: str, count_col: str) -> LookupJoin:
        """Choose a strategy for ``values``, which has every key and its row count in ``count_col``."""
        return (
            cls(broadcast=True)
            if fits_in_broadcast(values)
            else cls._salting(values, key, count_col)
        )

    @classmethod
    def for_passes(
        cls, values: DataFrame, key: str, count_col: str, *extra_hot_keys: str | int
    ) -> LookupJoin:
        """Like ``measure``, for a lookup table that changes on every iteration of a job.

        The table is never broadcast, since that would collect it to the driver on each iteration.
        """
        hot_keys = (*cls._salting(values, key, count_col).hot_keys, *extra_hot_keys)
        return cls(broadcast=False, hot_keys=hot_keys, repeated=True)

    @classmethod
    def between(cls, df: DataFrame, values: DataFrame, *keys: str) -> LookupJoin:
        """Choose a strategy for joining ``values`` to each of the ``keys`` columns of ``df``."""
        return (
            cls(broadcast=True) if fits_in_broadcast(values) else cls.salted(df, *keys)
        )

    @classmethod
    def salted(cls, df: DataFrame, *keys: str) -> LookupJoin:
        """Build a salted shuffle join strategy from the hot keys in ``df``."""
        keys_df = df.select(F.explode(F.array(*keys)).alias("key")).dropna()
        return cls._salting(keys_df.groupBy("key").count(), "key", "count")

    @classmethod
    def _salting(cls, counts: DataFrame, key: str, count_col: str) -> LookupJoin:
        (total,) = counts.agg(F.sum(count_col)).first()
        hot_key_rows = (
            counts.filter(F.col(count_col) * NUM_SALT_BUCKETS > total)
            .select(key)
            .collect()
        )
        return cls(broadcast=False, hot_keys=tuple(row[key] for row in hot_key_rows))

    def narrowed(self, values: DataFrame, key: str, count_col: str) -> LookupJoin:
        """Choose a strategy for a subset of the keys. A broadcast strategy is reused as is."""
        return self if self.broadcast else self.measure(values, key, count_col)

    def join(
        self, df: DataFrame, values: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join the lookup table ``values`` to ``df`` on ``key``.

        ``values`` should have few rows per key, and the rows of ``df`` should be mostly distinct.
        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        """
        if self.broadcast:
            return df.join(F.broadcast(values), key, how)
        salted_df = df if "_salt" in df.columns else self._with_salt(df, key)
        replicated_df = values.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts(key) - 1))
        )
        if self.repeated:
            replicated_df = replicated_df.hint("merge")
        return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")

    def laid_out(self, df: DataFrame, key: str) -> AbstractContextManager[DataFrame]:
        """Cache ``df``, pre-partitioned if needed so that joins on ``key`` do not reshuffle it."""
        if not self.broadcast:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            num_partitions = max(parallelism, df.count() // _PARTITION_ROWS)
            partitioned_df = self._with_salt(df, key).repartition(
                num_partitions, key, "_salt"
            )
            df = partitioned_df.sortWithinPartitions(key, "_salt")
        return cached(df)

    def _salts(self, key: str) -> Column:
        return F.when(
            F.col(key).isNull() | F.col(key).isin(*self.hot_keys), NUM_SALT_BUCKETS
        ).otherwise(1)

    def _with_salt(self, df: DataFrame, key: str) -> DataFrame:
        hashable_columns = [name for name, kind in df.dtypes if "map<" not in kind]
        return df.withColumn(
            "_salt", F.pmod(F.hash(*hashable_columns), self._salts(key))
        )

    def join_sides(self, df: DataFrame, players: DataFrame, value: str) -> DataFrame:
        """Add both players' ``value`` as ``white_<value>`` and ``black_<value>``."""
        for side in ("white", "black"):
            values = players.select("player", value).toDF(
                f"{side}_player", f"{side}_{value}"
            )
            df = self.join(df, values, f"{side}_player")
        return df


def join_lookup(
    df: DataFrame, values: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a one-off ``LookupJoin``, materializing and sizing ``values`` in a single pass."""
    values, metrics = materialize_with_metrics(values, size=_total_bytes(values))
    if metrics["size"] > BROADCAST_BYTES:
        return LookupJoin.salted(df, key).join(df, values, key, how)
    return LookupJoin(broadcast=True).join(
        df, values.coalesce(_BROADCAST_TASKS), key, how
    )
