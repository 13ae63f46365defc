"""Skew-aware joins for data in which one key accounts for a large share of the rows.

The lookup side is always reduced to one row per key first, which partial aggregation does before the
shuffle. It is broadcast only if its size has been measured or is bounded by construction.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_and,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    substring,
)

from caskline.operators.bloom import BYTES_PER_KEY, BloomFilter
from caskline.schema import INT, LONG, TEXT
from caskline.session import materialize

BROADCAST_BYTES = 128 * 1024 * 1024
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 2_000
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16
_MAX_RANGES = 32
_FEW_KEYS = 1_000
# Above this load, the Bloom filter's false positive rate is too high to justify its cost.
_MAX_KEYS_PER_FILTER_BYTE = 2
_PREFIX_LENGTHS = [0, 1, 2, 4, 5, 6, 7, 8, 10, 12, 16, 32]


def get_distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return rows.select(key).filter(col(key).isNotNull()).distinct()


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` that occur in more than one row."""
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter("count > 1")
        .select(key)
    )


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, using null-safe equality.

    If null keys should not match, filter them out of ``per_key`` first.

    The null-safe condition also helps with skew. Adaptive query execution (AQE) splits a skewed partition only
    if both sides come directly from a shuffle. A plain equality would reuse the partitioning of the aggregation
    that produced ``per_key`` and send all rows of a hot key to one task.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_per_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(per_key.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_hot_keys_apart(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    how: str = "inner",
    null_matches: bool = False,
) -> DataFrame:
    """Join two large DataFrames, one with at most one row per key, without shuffling the rows of hot keys.

    Those rows use a broadcast join against at most ``MAX_HOT_KEYS`` rows of ``per_key``. All other rows use
    a shuffle join. If there are no hot keys, Spark prunes the broadcast branch.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            join_per_key(left, right, key, how)
            if null_matches
            else left.join(right, key, how)
        )

    hot_keys = broadcast(
        find_hot_keys(rows.groupBy(key).count(), key, "count").select(key)
    )
    hot_lookup = join_per_key(per_key, hot_keys, key, "left_semi")
    hot_rows, other_rows = (
        join_per_key(rows, hot_keys, key, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return join(other_rows, per_key).union(join(hot_rows, broadcast(hot_lookup)))


def is_hot_key(count_col: str) -> Column:
    """Return a predicate that is true when a key's row count reaches ``HOT_KEY_ROWS``."""
    return col(count_col) >= HOT_KEY_ROWS


def find_hot_keys(key_counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the top hot keys from per-key counts. Any beyond ``MAX_HOT_KEYS`` hold under 0.05% of the rows each."""
    return (
        key_counts.filter(is_hot_key(count_col))
        .orderBy(desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )


def join_adaptive(
    rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`join_per_key` on a materialized ``per_key``: broadcast it if small, otherwise isolate hot keys."""
    if per_key.agg(fits_broadcast(per_key)).first()[0]:
        return join_per_key(rows, broadcast(per_key), key, how)
    return join_hot_keys_apart(rows, per_key, key, how, null_matches=True)


def join_sparse(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Left join like :func:`join_adaptive`, but without shuffling unmatched rows. Use when few ``rows`` match."""
    if per_key.agg(fits_broadcast(per_key)).first()[0]:
        return join_per_key(rows, broadcast(per_key), key, "left")
    flagged = KeySet(per_key.select(key)).marked(rows, "_matched")
    return _join_flagged(flagged, "_matched", per_key, key)


def _join_flagged(
    rows: DataFrame, flag_col: str, per_key: DataFrame, key: str
) -> DataFrame:
    """Left join the rows where ``flag_col`` is true. The rest pass through unmatched, without a shuffle."""
    joined = join_hot_keys_apart(
        rows.filter(col(flag_col)), per_key, key, "left", null_matches=True
    )
    return joined.unionByName(
        rows.filter(~col(flag_col)), allowMissingColumns=True
    ).drop(flag_col)


def _is_broadcast_disabled(rows: DataFrame) -> bool:
    return rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def fits_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> Column:
    """Return an aggregate expression that checks whether ``rows`` is small enough to broadcast.

    Columns must be scalars or arrays of fixed-width values. Always false if broadcast joins are disabled.
    """
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns)
    text_sizes = [
        f"zeroifnull(octet_length(`{field.name}`))"
        for field in rows.schema
        if field.dataType == TEXT
    ]
    array_sizes = [
        f"8 * zeroifnull(array_size(`{name}`))"
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    disabled = _is_broadcast_disabled(rows)
    return expr(
        f"zeroifnull(sum({' + '.join([str(fixed_bytes), *text_sizes, *array_sizes])})) <= {-1 if disabled else max_bytes}"
    )


class KeySet:
    """A single column of distinct keys, ideally cached or materialized, used to filter large tables.

    The keys are measured eagerly. The planner cannot know that a large table yields only a few keys, and by
    the time AQE finds out, the table being filtered has already been shuffled. A small set is broadcast.

    For a set larger than ``max_bytes``, a Bloom filter is broadcast instead, along with the table's few false
    positive keys. These are computed from the key column alone, so the result is exact without shuffling full
    rows. The table is read twice and must return the same keys each time. Rows that pass the filter fall back to
    :func:`join_hot_keys_apart` only if the filter and the false positives together exceed ``max_bytes``.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = BROADCAST_BYTES):
        (self._key,) = keys.columns
        self._keys = keys
        self._max_bytes = max_bytes
        key, count = col(self._key), F.count("*")
        stats = keys.agg(
            fits_broadcast(keys, max_bytes),
            F.min(key),
            F.max(key),
            F.count(key) < count,
            count,
        )
        self.is_small, min_key, max_key, self._has_null, self._count = stats.first()
        self._filter_bytes = min(self._count * BYTES_PER_KEY, max_bytes // 2)
        self._in_range = key.between(min_key, max_key) | (
            key.isNull() & lit(self._has_null)
        )
        if "\N{REPLACEMENT CHARACTER}" in f"{min_key}{max_key}":
            # A key with invalid UTF-8 is altered when decoded into Python, so it cannot be used as a bound.
            self._in_range = lit(True)

    @property
    def in_range(self) -> Column:
        """A predicate on the set's min/max bounds, which can be pushed down to skip row groups."""
        return self._in_range

    def matching(self, rows: DataFrame, outside: DataFrame | None = None) -> DataFrame:
        """Return the rows whose key is in the set. Invoice numbers increase, so the range filter skips old row groups.

        If given, ``outside`` must contain no key in the set and every other key in ``rows``. Any of its keys that
        passes the Bloom filter is a false positive, which avoids shuffling a large set again to find them.
        """
        if outside is not None:
            outside = outside.select(
                col(self._key).cast(self._keys.schema[0].dataType)
            ).filter(self._in_range)
        return self._join(rows.filter(self._in_range), "left_semi", outside)

    def within_ranges(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to a few string key ranges that cover the set, if it is small. Runs one or two Spark jobs.

        A batch's keys are clustered, such as today's invoices plus some late arrivals, and a single range would
        span all history between them. Keys are grouped by the longest prefix that yields few enough ranges.
        """
        key = col(self._key)
        if not self.is_small:
            return rows
        lengths, bounds = _PREFIX_LENGTHS, (
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        ranges = self._keys.dropna().select(key.alias("low"), key.alias("high"))
        if self._count > _FEW_KEYS:
            # Prune high-cardinality prefix lengths first, to avoid exploding every key once per length.
            counts = self._keys.agg(
                *(approx_count_distinct(key.substr(1, length)) for length in lengths)
            ).first()
            lengths = [
                length
                for length, count in zip(lengths, counts)
                if count <= 2 * _MAX_RANGES
            ]
            ranges = ranges.groupBy(substring("low", 1, max(lengths))).agg(*bounds)
        exploded = ranges.withColumn("length", explode(lit(lengths)))
        ranges = exploded.groupBy("length", F.left("low", "length")).agg(*bounds)
        with_counts = ranges.withColumn(
            "ranges", F.count("*").over(Window.partitionBy("length"))
        )
        candidate_ranges = with_counts.filter(col("ranges") <= _MAX_RANGES).collect()
        if any(
            "\N{REPLACEMENT CHARACTER}" in row.low + row.high
            for row in candidate_ranges
        ):
            return rows
        max_length = max((row.length for row in candidate_ranges), default=0)
        predicates = (
            key.between(row.low, row.high)
            for row in candidate_ranges
            if row.length == max_length
        )
        return rows.filter(reduce(or_, predicates, key.isNull() & lit(self._has_null)))

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Pre-filter ``rows`` for an aggregation without a shuffle. A large set may let non-matching rows through."""
        return self.matching(rows) if self.is_small else rows.filter(self._in_range)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return matching rows plus Bloom filter false positives. The filter is a far smaller broadcast than the keys."""
        if not self._can_sift(rows):
            return self.matching(rows)
        return (
            self._filter.marked(rows.filter(self._in_range), "_passes")
            .filter("_passes")
            .drop("_passes")
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._join(rows, "left_anti")

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key is in the set."""
        members = self._keys.withColumn(name, lit(True))
        if self.is_small:
            joined = join_per_key(rows, broadcast(members), self._key, "left")
        elif not self._can_sift(rows):
            joined = join_hot_keys_apart(
                rows, members, self._key, "left", null_matches=True
            )
        else:
            flagged, false_positives = self._sift(rows)
            if false_positives is None:
                joined = _join_flagged(flagged, "_passes", members, self._key)
            else:
                joined = join_per_key(
                    flagged,
                    broadcast(false_positives.withColumn(name, lit(False))),
                    self._key,
                    "left",
                )
                joined = joined.withColumn(name, coalesce(name, "_passes"))
        return joined.select(*rows.columns, coalesce(name, lit(False)).alias(name))

    def _join(
        self, rows: DataFrame, how: str, outside: DataFrame | None = None
    ) -> DataFrame:
        def shuffle_join(subset: DataFrame) -> DataFrame:
            return join_hot_keys_apart(
                subset, self._keys, self._key, how, self._has_null
            ).select(*rows.columns)

        if self.is_small:
            return join_per_key(rows, broadcast(self._keys), self._key, how)
        if not self._can_sift(rows):
            return shuffle_join(rows)
        flagged, false_positives = self._sift(rows, outside)
        positives, negatives = (
            flagged.filter(col("_passes") == passes).drop("_passes")
            for passes in (True, False)
        )
        if false_positives is None:
            return (
                shuffle_join(positives)
                if how == "left_semi"
                else shuffle_join(positives).union(negatives)
            )
        if how == "left_semi":
            return join_per_key(
                positives, broadcast(false_positives), self._key, "left_anti"
            )
        joined = join_per_key(
            flagged,
            broadcast(false_positives.withColumn("_is_stray", lit(True))),
            self._key,
            "left",
        )
        return joined.filter("_is_stray OR NOT _passes").drop("_is_stray", "_passes")

    def _can_sift(self, rows: DataFrame) -> bool:
        """Check that a Bloom filter can be broadcast, would be selective, and hashes both sides' keys identically."""
        key_type = self._keys.schema[self._key].dataType
        hash_compatible = (
            key_type in (TEXT, LONG, INT)
            and rows.select(self._key).schema[0].dataType == key_type
        )
        has_capacity = self._count <= self._filter_bytes * _MAX_KEYS_PER_FILTER_BYTE
        return hash_compatible and has_capacity and not _is_broadcast_disabled(rows)

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self._keys, self._filter_bytes)

    def _sift(
        self, rows: DataFrame, outside: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return ``rows`` with the Bloom filter flag ``_passes``, and the false positive keys if broadcastable."""
        flagged = self._filter.marked(rows, "_passes")
        if outside is not None:
            outside_hits = (
                self._filter.marked(outside, "_passes")
                .filter("_passes")
                .select(self._key)
                .distinct()
            )
            if (false_positives := self._stored_if_few(outside_hits)) is not None:
                return flagged, false_positives
        candidate_keys = flagged.filter("_passes").select(
            self._key, lit(True).alias("_is_stray")
        )
        combined_keys = candidate_keys.union(self._keys.select(self._key, lit(False)))
        classified_keys = combined_keys.groupBy(self._key).agg(
            bool_and("_is_stray").alias("_is_stray")
        )
        return flagged, self._stored_if_few(
            classified_keys.filter("_is_stray").select(self._key)
        )

    def _stored_if_few(self, false_positives: DataFrame) -> DataFrame | None:
        false_positives = materialize(false_positives, "stray-keys")
        is_small = false_positives.agg(
            fits_broadcast(false_positives, self._max_bytes - self._filter_bytes)
        ).first()[0]
        return false_positives if is_small else None
