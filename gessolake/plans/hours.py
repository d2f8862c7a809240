"""Queries on museum opening hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftright,
    upper,
    when,
)

from gessolake.functions.clock import (
    WEEKDAYS,
    clock_minutes,
    format_time_of_day,
    count_weekdays,
    minutes_between,
    weekday_number,
)
from gessolake.functions.columns import coalesce_zero, single_bit_mask
from gessolake.operators.ranking import rows_at_min_max, top_with_ties, with_ranks
from gessolake.operators.relations import semi_join, append_null_row
from gessolake.operators.skew import lookup_join
from gessolake.plans.holdings import count_works_per_museum
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise


def with_opening_minutes(hours: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``open_minute``, ``close_minute``, signed ``minutes_open`` and ``minutes_wrapped``."""
    start = col("open_minute")
    end = col("close_minute")
    minute_cols = {
        f"{name}_minute": clock_minutes(col(name), strict) for name in ("open", "close")
    }
    return hours.withColumns(minute_cols).withColumns(
        {
            "minutes_open": minutes_between(start, end),
            "minutes_wrapped": minutes_between(start, end, wrap=True),
        }
    )


def opening_durations(
    spark: SparkSession, dataset: Dataset, *, strict: bool = False
) -> DataFrame:
    """Return each raw entry with its times in minutes since midnight and its opening duration.

    Closing after midnight makes ``minutes_open`` negative; ``minutes_wrapped`` rolls over to the
    next day instead. Unparseable times produce nulls, or fail the job if ``strict`` is set.
    """
    return with_opening_minutes(
        Catalogue.open(spark, dataset).raw("museum_hours"), strict
    )


def open_both_days(
    spark: SparkSession, dataset: Dataset, *, day: str = "Monday", also: str = "Sunday"
) -> DataFrame:
    """Return museums open on both days (case-insensitive), one row per spelling of ``day``."""
    catalogue = Catalogue.open(spark, dataset)
    upper_day = upper("day")
    days = _entries_with_other_day(
        catalogue, upper_day == day.upper(), upper_day == also.upper()
    )
    museums = catalogue.raw("museum").select("museum_id", "name", "city")
    return lookup_join(museums, days, "museum_id").distinct()


def open_both_days_exact(
    spark: SparkSession, dataset: Dataset, *, day: str = "Sunday", also: str = "Monday"
) -> DataFrame:
    """Return museums with entries for both days (exact match), along with their locations."""
    catalogue = Catalogue.open(spark, dataset)
    days = _entries_with_other_day(catalogue, col("day") == day, col("day") == also)
    museums = catalogue.raw("museum").select(
        "museum_id", col("name").alias("museum_name"), "city", "state", "country"
    )
    return lookup_join(museums, days, "museum_id").distinct()


def _entries_with_other_day(
    catalogue: Catalogue, is_day: Column, is_other_day: Column
) -> DataFrame:
    # Cleaning keeps at least one entry per museum and day, so the raw table gives the same result.
    days = catalogue.raw("museum_hours").select("museum_id", "day")
    other_day_museums = days.filter(is_other_day).select("museum_id").distinct()
    return (
        days.filter(is_day).distinct().join(other_day_museums, "museum_id", "left_semi")
    )


def saturday_hours_if_open_sunday(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the raw Saturday entries for museums that also open on Sunday."""
    hours = Catalogue.open(spark, dataset).raw("museum_hours")
    saturdays, sundays = (
        hours.filter(col("day") == day) for day in ("Saturday", "Sunday")
    )
    return semi_join(saturdays, sundays, "museum_id")


def museum_timetable(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the cleaned opening hours of each catalogued museum with its name and city."""
    catalogue = Catalogue.open(spark, dataset)
    museums = catalogue.one_per_key("museum").select("museum_id", "name", "city")
    hours = catalogue.clean("museum_hours").select("museum_id", "day", "open", "close")
    return lookup_join(
        hours, museums, "museum_id", profile=catalogue.raw("museum_hours")
    )


def open_daily_counts(
    spark: SparkSession, dataset: Dataset, *, days: int = 7
) -> DataFrame:
    """Count museums open every day under three definitions, using the cleaned hours.

    ``no_of_museums`` counts those with exactly ``days`` entries and ``museums_all_day_open`` those
    with at least that many, regardless of weekday. ``museums_all_weekdays`` counts those with at
    least ``days`` distinct weekdays.
    """
    hours = Catalogue.open(spark, dataset).clean("museum_hours")
    counts_per_museum = hours.groupBy("museum_id").agg(
        count("*").alias("entries"), count_weekdays(col("day")).alias("weekdays")
    )
    return counts_per_museum.agg(
        count_if(col("entries") == days).alias("no_of_museums"),
        count_if(col("entries") >= days).alias("museums_all_day_open"),
        count_if(col("weekdays") >= days).alias("museums_all_weekdays"),
    )


def open_daily_exact(
    spark: SparkSession, dataset: Dataset, *, days: int = 7
) -> DataFrame:
    """Count museums with exactly ``days`` cleaned entries."""
    return open_daily_counts(spark, dataset, days=days).select("no_of_museums")


def open_daily_at_least(
    spark: SparkSession, dataset: Dataset, *, days: int = 7
) -> DataFrame:
    """Count museums with at least ``days`` cleaned entries."""
    return open_daily_counts(spark, dataset, days=days).select("museums_all_day_open")


def longest_opening(
    spark: SparkSession, dataset: Dataset, *, wrap: bool = False, strict: bool = False
) -> DataFrame:
    """Return the museum and day with the longest opening duration, including ties.

    Closing after midnight gives a negative duration unless ``wrap`` is set. A top-ranked entry
    with no match in the museum table is dropped, with no fallback to the next longest.
    """
    catalogue = Catalogue.open(spark, dataset)
    duration_col = "minutes_wrapped" if wrap else "minutes_open"
    openings = (
        with_opening_minutes(catalogue.clean("museum_hours"), strict)
        .select("museum_id", "day", "open_minute", "close_minute", duration_col)
        .filter(col(duration_col).isNotNull())
    )
    museums = catalogue.raw("museum").select("museum_id", "name", "state")
    return lookup_join(
        museums, top_with_ties(materialise(openings), duration_col), "museum_id"
    ).select(
        "name",
        "state",
        F.round(col(duration_col) / 60, 6).alias("hr_open"),
        "day",
        format_time_of_day(col("open_minute")).alias("open_time"),
        format_time_of_day(col("close_minute")).alias("close_time"),
    )


def opening_ranking(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Rank raw entries by descending opening duration, with unparseable entries last."""
    openings = opening_durations(spark, dataset).select(
        "museum_id", "day", "minutes_wrapped"
    )
    return with_ranks(openings, "minutes_wrapped", rnk="rank_desc")


def opening_extremes(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the raw entries with the longest and shortest durations, wrapping past midnight."""
    openings = opening_durations(spark, dataset).select(
        "museum_id", "day", "open", "close", "minutes_wrapped"
    )
    return rows_at_min_max(openings, "minutes_wrapped").withColumnRenamed(
        "is_highest", "is_longest"
    )


def weekly_minutes_open(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Sum each museum's weekly opening minutes, using the longest parseable entry per weekday."""
    entries = opening_durations(spark, dataset).select(
        "museum_id", weekday_number(col("day")).alias("weekday"), "minutes_wrapped"
    )
    daily = entries.groupBy("museum_id", "weekday").agg(
        F.max("minutes_wrapped").alias("minutes")
    )
    return (
        daily.dropna()
        .groupBy("museum_id")
        .agg(F.sum("minutes").alias("minutes_per_week"))
    )


def works_on_view_by_hour(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count open museums and their cleaned works at the start of each of the week's 168 hours.

    Each weekly schedule is encoded as seven bitmasks, one bit per hour, so overlapping entries
    count once. Museums with identical schedules are aggregated before exploding to hourly rows.
    """
    catalogue = Catalogue.open(spark, dataset)
    schedules = (
        _weekly_masks(catalogue.raw("museum_hours"))
        .join(count_works_per_museum(catalogue, "n_works"), "museum_id", "left")
        .groupBy(*WEEKDAYS)
        .agg(count("*").alias("n_museums"), F.sum("n_works").alias("n_works"))
    )
    is_open = bit_get("mask", "hour_of_day") == 1
    count_cols = ["n_museums", "n_works"]
    return (
        append_null_row(schedules)
        .unpivot(count_cols, WEEKDAYS, "day", "mask")
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .groupBy("day", "hour_of_day")
        .agg(
            *[
                coalesce_zero(F.sum(when(is_open, col(name)))).alias(name)
                for name in count_cols
            ]
        )
    )


def _weekly_masks(hours: DataFrame) -> DataFrame:
    """Build one bitmask column per weekday for each museum; bit ``h`` means open at ``h``:00."""

    def mask_before(minute: Column) -> Column:
        return single_bit_mask(ceil(minute / 60).cast("int")) - 1

    start = col("open_minute")
    entries = with_opening_minutes(hours.filter(col("museum_id").isNotNull())).select(
        "museum_id",
        weekday_number(col("day")).alias("weekday"),
        (mask_before(start + col("minutes_wrapped")) - mask_before(start)).alias(
            "two_days"
        ),
    )
    masks = [
        when(col("weekday") == day_index, col("two_days") % (1 << 24)).when(
            col("weekday") == (day_index - 1) % 7, shiftright("two_days", 24)
        )
        for day_index in range(7)
    ]
    return entries.groupBy("museum_id").agg(
        *[bit_or(mask).alias(day) for day, mask in zip(WEEKDAYS, masks, strict=True)]
    )
