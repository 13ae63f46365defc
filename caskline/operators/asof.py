"""Forward as-of join: match each row to the next timestamp in a timeline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    to_date,
    year,
)

from caskline.operators.joins import join_adaptive
from caskline.session import materialize


def with_next_timestamp(
    df: DataFrame, time_col: str, timeline: DataFrame, timeline_col: str
) -> DataFrame:
    """Add ``timeline_col``: the earliest timestamp in ``timeline`` at or after the row's ``time_col``, or null.

    An inequality join would compare every row with every timestamp. Instead, rows are joined by date to a lookup
    of each day's timestamps and the first timestamp after that day. Each window partition has one row per day of
    a year. The timeline is expected to be a schedule, with at most a few thousand timestamps per day.
    """
    timestamps = timeline.select(to_date(timeline_col).alias("_day"), timeline_col)
    days = (
        timestamps.unionByName(
            df.select(to_date(time_col).alias("_day")).distinct(),
            allowMissingColumns=True,
        )
        .filter("_day IS NOT NULL")
        .groupBy("_day")
        .agg(
            collect_set(timeline_col).alias("_moments"),
            F.min(timeline_col).alias("_first"),
        )
    )
    later_days_window = (
        Window.partitionBy(year("_day"))
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_ts_per_year = (
        timeline.groupBy(year(timeline_col))
        .agg(F.min(timeline_col).alias(timeline_col))
        .agg(collect_list(timeline_col))
    )
    days = days.withColumn("_year_firsts", first_ts_per_year.scalar())
    later_year_ts = array_min(
        F.filter("_year_firsts", lambda ts: year(ts) > year("_day"))
    )
    days = days.select(
        "_day",
        "_moments",
        coalesce(F.min("_first").over(later_days_window), later_year_ts).alias(
            "_later"
        ),
    )

    joined = join_adaptive(
        df.withColumn("_day", to_date(time_col)),
        materialize(days, "days"),
        "_day",
        "left",
    )
    same_day_ts = array_min(F.filter("_moments", lambda ts: ts >= col(time_col)))
    return joined.select(
        *df.columns, coalesce(same_day_ts, "_later").alias(timeline_col)
    )
