"""Data quality checks and day and time format profiling for the raw opening hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    right,
    substring,
    upper,
    when,
)

from gessolake.functions.clock import clock_minutes, format_time_of_day, weekday_number
from gessolake.operators.duplicates import number_duplicates
from gessolake.operators.relations import distinct_ids
from gessolake.operators.skew import lookup_join
from gessolake.plans.hours import with_opening_minutes
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.schemas import KEYS


def hours_defects(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return one row per invalid entry and ``defect``.

    The defects are ``repeated_day``, ``bad_day``, ``bad_clock``, ``closes_first`` and
    ``unknown_museum``.
    """
    catalogue = Catalogue.open(spark, dataset)
    hours = catalogue.raw("museum_hours")
    key_cols = KEYS["museum_hours"]
    duplicate_keys = (
        hours.groupBy(*key_cols)
        .agg(count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    museums = distinct_ids(catalogue.raw("museum"), "museum_id").withColumn(
        "_known", lit(True)
    )
    entries = lookup_join(hours, duplicate_keys, key_cols, "left", nulls_match=True)
    entries = lookup_join(entries, museums, "museum_id", "left", profile=hours)
    defect_conditions = {
        "repeated_day": col("_copies").isNotNull(),
        "bad_day": weekday_number(col("day")).isNull(),
        "bad_clock": col("minutes_open").isNull(),
        "closes_first": col("minutes_open") <= 0,
        "unknown_museum": col("_known").isNull(),
    }
    defects = array(
        *[when(condition, name) for name, condition in defect_conditions.items()]
    )
    exploded = with_opening_minutes(entries).select(
        "museum_id", "day", "open", "close", explode(defects).alias("defect")
    )
    return exploded.filter(col("defect").isNotNull())


def numbered_hours(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Assign row numbers to entries within each museum and day. Cleaning removes row 2."""
    return number_duplicates(
        Catalogue.open(spark, dataset).raw("museum_hours"), KEYS["museum_hours"]
    )


def duplicates_after_repair(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the (museum, day) keys still duplicated after cleaning removes their second entry."""
    hours = Catalogue.open(spark, dataset).clean("museum_hours")
    entry_counts = hours.groupBy(*KEYS["museum_hours"]).agg(
        count("*").alias("n_entries")
    )
    return entry_counts.filter(col("n_entries") > 1)


def day_spellings(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count the entries and case variants for each uppercased day name."""
    hours = Catalogue.open(spark, dataset).raw("museum_hours")
    spelling_counts = hours.groupBy("day").count()
    return spelling_counts.groupBy(upper("day").alias("day_name")).agg(
        F.sum("count").alias("n_entries"), count("day").alias("n_spellings")
    )


def parsed_time_counts(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each distinct time string with its frequency and parsed time of day."""
    parsed = _count_time_strings(spark, dataset).withColumn(
        "minute", clock_minutes(col("clock"))
    )
    return parsed.withColumn("time_of_day", format_time_of_day(col("minute")))


def time_separator_counts(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count occurrences of each separator between ``hh:mm`` and AM/PM in parseable time strings."""
    time_string = col("clock")
    parseable = _count_time_strings(spark, dataset).filter(
        clock_minutes(time_string).isNotNull()
    )
    separator = substring(time_string, 6, length(time_string) - 7).alias("separator")
    return parseable.groupBy(separator).agg(F.sum("n_uses").alias("n_uses"))


def time_suffix_counts(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count time strings by their two-character suffix, which should be AM or PM."""
    suffix = right("clock", lit(2)).alias("ending")
    return (
        _count_time_strings(spark, dataset)
        .groupBy(suffix)
        .agg(F.sum("n_uses").alias("n_uses"))
    )


def _count_time_strings(spark: SparkSession, dataset: Dataset) -> DataFrame:
    hours = Catalogue.open(spark, dataset).raw("museum_hours")
    time_strings = hours.select(explode(array("open", "close")).alias("clock"))
    return time_strings.groupBy("clock").agg(count("*").alias("n_uses"))
