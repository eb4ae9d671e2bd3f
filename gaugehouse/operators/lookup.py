"""Join a large, skewed table to a smaller one that may still be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from gaugehouse.operators.sizing import spread
from gaugehouse.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.gaugehouse.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024**2
_HOT_KEY_SHARE = 0.001
_WORD_BYTES = 8
_BITMAP_WORDS = 2**20
_SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    nulls_match: bool = False,
    *,
    hot_by: Sequence[str] = (),
    fits: bool | None = None,
) -> DataFrame:
    """Left join `df` to `lookup_df`, using a broadcast join if possible and a salted join otherwise.

    `lookup_df` must have at most one row per join key, and only scalar, numeric array or struct columns. Its size
    is measured first, so it should be cheap to read twice; otherwise pass the result of `fits_broadcast` as `fits`.
    Within the size limit it is broadcast and `df` is not shuffled. Above the limit, hot keys are salted across
    many tasks and their lookup rows are replicated. If `hot_by` names a subset of the join columns, every key
    with a frequent value in those columns is treated as hot.
    """
    if fits_broadcast(lookup_df) if fits is None else fits:
        return _left_join(df, F.broadcast(lookup_df), on, nulls_match)

    # Sized so that one salt bucket of the hottest key is no larger than the largest unsalted key.
    num_salts = min(get_shuffle_partitions(df.sparkSession), int(1 / _HOT_KEY_SHARE))
    lookup_df = lookup_df.withColumns(
        {name: F.col(name).cast(df.schema[name].dataType) for name in on}
    )
    is_hot = _is_hot_key(df, hot_by or on)
    # Salting by input partition ID distributes even exact duplicates and, unlike a random salt, is stable on retry.
    salted_df = df.withColumn(
        _SALT_COLUMN, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    salted_lookup_df = lookup_df.withColumn(
        _SALT_COLUMN,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return _left_join(
        salted_df, salted_lookup_df, [*on, _SALT_COLUMN], nulls_match
    ).drop(_SALT_COLUMN)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    """Filter `df` with a null-safe `left_semi` or `left_anti` join. Either side may contain duplicate keys.

    Both sides are shuffled into `num_partitions` partitions. If it is None, `keys_df` is broadcast instead.
    """
    join_key = F.struct(*on).alias("_key")
    other_cols = [name for name in df.columns if name not in on]
    left = df.select(join_key, *other_cols)
    right = keys_df.select(join_key)
    if num_partitions is None:
        right = F.broadcast(right)
    else:
        left = spread(left, "_key", tasks=num_partitions)
        right = spread(right, "_key", tasks=num_partitions).hint("shuffle_hash")
    return (
        left.join(right, "_key", how).select("_key.*", *other_cols).select(*df.columns)
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key is definitely not in `keys_df` and rows that may match.

    The keys are broadcast as a Bloom filter of bounded size. With ten million keys, the false positive rate
    is below 10%. Both sides must have the same key types.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(_BITMAP_WORDS)).alias("_word")
    bit_indexes = (
        (F.shiftrightunsigned(key_hash, shift) % 64).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, bit_index) for bit_index in bit_indexes
    )
    mask = first_bit.bitwiseOR(second_bit)
    bitmap_df = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "_word", "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(~may_match).select(*df.columns), joined_df.filter(
        may_match
    ).select(*df.columns)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its measured size is within the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of `df` is within the limit configured by `BROADCAST_LIMIT_SETTING`."""
    return df.agg(total_bytes(df)).first()[0] <= get_broadcast_limit(df.sparkSession)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, as measured by `total_bytes`."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def total_bytes(df: DataFrame, columns: Sequence[str] = ("*",)) -> Column:
    """Return an aggregate expression estimating the size of `columns`, so an existing pass can also measure them."""
    return F.zeroifnull(
        F.sum(_value_bytes(F.struct(*columns), df.select(*columns).schema))
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(_WORD_BYTES),
        )
    if isinstance(data_type, StringType):
        return _WORD_BYTES + F.zeroifnull(F.octet_length(value)).cast("bigint")
    if isinstance(data_type, ArrayType):
        return _WORD_BYTES * (1 + F.zeroifnull(F.array_size(value)).cast("bigint"))
    return F.lit(_WORD_BYTES)


def _is_hot_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Flag all keys (including null) more frequent than `_HOT_KEY_SHARE`, and at most `1 / _HOT_KEY_SHARE` in total."""
    key_hash = F.xxhash64(*on)
    (hot_hashes,) = (
        df.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], _HOT_KEY_SHARE)
        .first()
    )
    return key_hash.isin(hot_hashes)


def _left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], nulls_match: bool
) -> DataFrame:
    key_aliases = {name: f"_matched_{name}" for name in on}
    join_conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(name) == F.col(alias)
        )
        for name, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())
