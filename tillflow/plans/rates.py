"""Maintain the daily rate table and the rate cache from previously fetched bank exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillflow.functions.money import DEFAULT_RATE
from tillflow.operators.rates import (
    select_daily_rate_candidates,
    parse_rate_cache,
    parse_rate_pages,
    parse_rate_payloads,
    build_rate_cache,
    build_daily_rates,
)
from tillflow.scratch import create_scratch_folder
from tillflow.sources.tables import read_table
from tillflow.sources.versioned import (
    Version,
    VersionedTable,
    empty_frame,
    parquet_writer,
)


def read_rate_sources(
    spark: SparkSession, data_dir: str, lenient: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read rates from the cache records, API responses and HTML pages in `data_dir`.

    `lenient` skips malformed items in a response and parses `25,450.00` on a page as a decimal.
    """
    page_df = parse_rate_pages(read_table(spark, data_dir, "rate_pages"))
    return (
        parse_rate_cache(read_table(spark, data_dir, "rate_cache")),
        parse_rate_payloads(
            read_table(spark, data_dir, "rate_payloads"), skip_unreadable=lenient
        ),
        page_df.withColumn("usd_sell", col("usd_sell_decimal")) if lenient else page_df,
    )


def write_daily_rates(
    spark: SparkSession,
    data_dir: str,
    rate_table: str,
    default_rate: float = DEFAULT_RATE,
    lenient: bool = False,
) -> DataFrame:
    """Write a new version of the daily rate table and return it. Running streams pick it up."""
    candidates = select_daily_rate_candidates(
        *read_rate_sources(spark, data_dir, lenient)
    )
    table = VersionedTable(spark, rate_table)
    return table.read(table.replace(build_daily_rates(candidates, default_rate)))


def read_daily_rates(spark: SparkSession, rate_table: str | None) -> DataFrame:
    """Read the current daily rates. Empty if `rate_table` is None, so all days use the default."""
    if rate_table is None:
        return empty_frame(spark, "rate_date date, usd_sell double, rate_source string")
    return VersionedTable(spark, rate_table).read()


def upsert_rate_cache(
    spark: SparkSession, data_dir: str, cache_table: str
) -> DataFrame:
    """Upsert the fetched rates into the cache table and return its contents.

    If the table does not exist, it is seeded from the cache records in `data_dir`. A no-op merge
    does not commit a new version.
    """
    cache_df, api_df, page_df = read_rate_sources(spark, data_dir)
    table = VersionedTable(spark, cache_table)
    base_version = table.latest()
    if not base_version.number:
        base_version = table.replace(cache_df)
    merged = build_rate_cache(
        select_daily_rate_candidates(table.read(base_version), api_df, page_df)
    )
    unchanged_count = count_if(col("merge_action") == "kept")
    part = table.write_part(merged, parquet_writer(), kept=unchanged_count)
    if (
        base_version.schema.names == merged.columns
        and part.measures["kept"] == part.rows
    ):
        return table.read(base_version)
    return table.read(
        table.commit(Version(base_version.number + 1, (part,), merged.schema))
    )


def rates_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD sell rate from each stored rate API response."""
    return parse_rate_payloads(read_table(spark, data_dir, "rate_payloads")).drop(
        "fetched_at"
    )


def rates_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD sell rate from each stored HTML rate page."""
    return parse_rate_pages(read_table(spark, data_dir, "rate_pages")).drop(
        "fetched_at"
    )


def resolve_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rate table from the cache, API, HTML page or default, in priority order."""
    return write_daily_rates(spark, data_dir, create_scratch_folder(spark))


def rate_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate cache after upserting the fetched rates, with each day's `merge_action`."""
    return upsert_rate_cache(spark, data_dir, create_scratch_folder(spark))
