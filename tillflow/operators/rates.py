"""Resolve the daily USD sell rate from the rate cache, the rate API and the HTML rate page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    date_sub,
    exists,
    explode,
    flatten,
    from_json,
    get,
    lead,
    least,
    lit,
    make_date,
    map_contains_key,
    regexp_replace,
    reverse,
    sequence,
    struct,
    to_date,
    transform,
    translate,
    when,
    xxhash64,
)

from tillflow.functions.html_text import row_cells, table_body_rows
from tillflow.functions.json_text import (
    STRICT_JSON,
    parse_with_sentinel,
    unwrap_if_valid,
)
from tillflow.functions.money import DEFAULT_RATE, usd_to_vnd
from tillflow.functions.text import is_finite, number
from tillflow.functions.times import parse_day_first_date
from tillflow.operators.projection import with_pushdown_barrier

CURRENCY = "USD"
# A number on the rate page must exceed this VND threshold to be treated as a USD rate.
PAGE_RATE_FLOOR = 20_000
# Rate sources in priority order; days without a rate use the source "default".
RATE_SOURCES = ("cache", "api", "page")

_SENTINEL_YEAR = 10_000


def _fetch_metadata_columns() -> list[Column | str]:
    return ["fetch_id", "fetched_at", to_date("fetched_at").alias("rate_date")]


def parse_rate_payloads(
    payloads: DataFrame, skip_unreadable: bool = False
) -> DataFrame:
    """Extract the first positive USD `sell` value from each rate API response as `usd_sell`.

    Items with a missing or non-positive `sell` are skipped. Reaching a null or non-numeric `sell`
    marks the response as malformed and yields null, unless `skip_unreadable` is set.
    """
    sentinel = xxhash64("payload")
    body = when(col("http_status") < 400, col("payload"))
    parsed = with_pushdown_barrier(
        payloads, _sealed=parse_with_sentinel(body, "Data array<string>", sentinel)
    )
    items = transform(
        F.filter(
            unwrap_if_valid(col("_sealed"), sentinel)["Data"],
            lambda item: item.contains(CURRENCY),
        ),
        lambda item: from_json(item, "map<string, string>", STRICT_JSON),
    )
    quotes = F.filter(
        items,
        lambda item: (item["currencyCode"] == CURRENCY)
        & map_contains_key(item, "sell"),
    )
    sell_rates = transform(quotes, lambda item: number(item["sell"]))
    candidates = F.filter(
        sell_rates, lambda rate: coalesce(rate > 0, lit(not skip_unreadable))
    )
    return parsed.select(
        *_fetch_metadata_columns(), get(candidates, 0).alias("usd_sell")
    )


def _parse_ignoring_separators(cell: Column) -> Column:
    digits = translate(cell, ",.", "")
    return when(digits.rlike(r"^\d+\z"), digits.cast("double"))


def parse_rate_pages(pages: DataFrame) -> DataFrame:
    """Extract the USD sell rate from each fetched HTML rate page.

    The rate is the rightmost number above `PAGE_RATE_FLOOR` in the first USD row that has one.
    `usd_sell` treats every comma and dot as a thousands separator, so `25,450.00` is 2,545,000.
    `usd_sell_decimal` treats a final separator followed by one or two digits as the decimal point.
    """
    candidate_rows = F.filter(
        table_body_rows("html"),
        lambda row: row.contains(CURRENCY[0]) | row.contains("&#"),
    )
    usd_rows = F.filter(
        transform(candidate_rows, row_cells),
        lambda cells: exists(cells, lambda cell: cell.contains(CURRENCY)),
    )
    reversed_cells = flatten(transform(usd_rows, lambda cells: reverse(cells)))
    rate_cells = F.filter(
        reversed_cells, lambda cell: _parse_ignoring_separators(cell) > PAGE_RATE_FLOOR
    )
    rate_text = col("_figure")
    decimal_text = translate(
        regexp_replace(rate_text, r"[,.](?!\d\d?\z)", ""), ",", "."
    )
    return with_pushdown_barrier(pages, _figure=get(rate_cells, 0)).select(
        *_fetch_metadata_columns(),
        _parse_ignoring_separators(rate_text).alias("usd_sell"),
        decimal_text.cast("double").alias("usd_sell_decimal"),
    )


def parse_rate_cache(records: DataFrame) -> DataFrame:
    """Reduce (cache_date, usd_sell) records to each day's maximum finite, non-zero rate or null."""
    rate = col("usd_sell")
    daily_rates = records.groupBy(
        parse_day_first_date("cache_date").alias("rate_date")
    ).agg(F.max(when(is_finite(rate) & (rate != 0), rate)).alias("usd_sell"))
    return daily_rates.where(col("rate_date").isNotNull())


def select_daily_rate_candidates(
    cache_df: DataFrame, api_df: DataFrame, page_df: DataFrame
) -> DataFrame:
    """Select the highest-priority `usd_sell` and `rate_source`, if any, for each day in the inputs.

    Within a source, the day's earliest rate is used. `<source>_fetches` counts the source's rows
    for that day, and `<source>_usable` counts those with a non-null rate.
    """
    tagged_dfs = (
        rates.withColumn("source", lit(source))
        for source, rates in zip(RATE_SOURCES, (cache_df, api_df, page_df))
    )
    quotes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)
    has_rate = col("usd_sell").isNotNull()
    priority = array_position(lit(list(RATE_SOURCES)), col("source"))
    candidate = struct(priority, "fetched_at", "fetch_id", "usd_sell", "source")
    best_candidate = F.min(when(has_rate, candidate))
    return quotes.groupBy("rate_date").agg(
        best_candidate["usd_sell"].alias("usd_sell"),
        best_candidate["source"].alias("rate_source"),
        *(count_if(col("source") == s).alias(f"{s}_fetches") for s in RATE_SOURCES),
        *(
            count_if((col("source") == s) & has_rate).alias(f"{s}_usable")
            for s in RATE_SOURCES
        ),
    )


def _forward_fill_days(df: DataFrame) -> DataFrame:
    """Repeat each row for every `_day` from its `rate_date` until the day before the next row's.

    The window and the result both have at most one row per calendar day.
    """
    next_date = lead("rate_date").over(Window.orderBy("rate_date"))
    spans = df.withColumn("_until", coalesce(date_sub(next_date, 1), "rate_date"))
    return spans.withColumn("_day", explode(sequence("rate_date", "_until"))).drop(
        "_until"
    )


def build_daily_rates(
    candidates: DataFrame, default_rate: float = DEFAULT_RATE
) -> DataFrame:
    """Return one rate per day over the date range of the `select_daily_rate_candidates` output.

    Days without a rate get `default_rate`; rates are not forward-filled.
    """
    has_rate = (col("_day") == col("rate_date")) & col("usd_sell").isNotNull()
    return _forward_fill_days(candidates).select(
        col("_day").alias("rate_date"),
        when(has_rate, col("usd_sell"))
        .otherwise(float(default_rate))
        .alias("usd_sell"),
        when(has_rate, col("rate_source")).otherwise("default").alias("rate_source"),
    )


def build_rate_cache(candidates: DataFrame) -> DataFrame:
    """Build the updated rate cache from the `select_daily_rate_candidates` output.

    Existing valid entries are preserved, and the default rate is never cached.
    """
    merge_action = (
        when(col("rate_source") == "cache", "kept")
        .when(col("cache_fetches") > 0, "replaced")
        .otherwise("inserted")
    )
    known_rates = candidates.where(col("usd_sell").isNotNull())
    return known_rates.select(
        "rate_date", "usd_sell", merge_action.alias("merge_action")
    )


def join_rates(
    rows: DataFrame, rates: DataFrame, day: Column, default_rate: float = DEFAULT_RATE
) -> DataFrame:
    """Left-join `usd_sell` and `rate_source` on `day` to a batch or stream, preserving row count.

    Only days with a non-default rate are broadcast, one row each. All others get `default_rate`.
    """
    known_rates = rates.where(col("rate_source") != "default")
    lookup = known_rates.select(
        col("rate_date").alias("_day"), "usd_sell", "rate_source"
    )
    joined = rows.join(broadcast(lookup), day == col("_day"), "left").drop("_day")
    return joined.fillna({"usd_sell": float(default_rate), "rate_source": "default"})


def join_last_known_rates(
    rows: DataFrame, rates: DataFrame, day: Column, default_rate: float = DEFAULT_RATE
) -> DataFrame:
    """Add the latest non-default rate on or before `day` as `rate_date` and `usd_sell`.

    Each rate is forward-filled until the next one: by day within its own year, then by year. This
    turns the as-of join into two broadcast joins whose size is barely affected by outlier dates.
    """
    known_rates = rates.where(col("rate_source") != "default").select(
        "rate_date",
        struct("rate_date", "usd_sell").alias("rate"),
        lead("rate_date").over(Window.orderBy("rate_date")).alias("next"),
    )
    year = F.year("rate_date")
    next_year = coalesce(F.year("next"), lit(_SENTINEL_YEAR))
    last_day = least(date_sub("next", 1), make_date(year, lit(12), lit(31)))
    daily_lookup = known_rates.select(explode(sequence("rate_date", last_day)), "rate")
    yearly_lookup = known_rates.where(next_year > year).select(
        explode(sequence(year + 1, next_year)), "rate"
    )
    year_key = when(day.isNotNull(), least(F.year(day), lit(_SENTINEL_YEAR)))
    rate = coalesce("_of_day", "_of_year")
    return (
        rows.join(
            broadcast(daily_lookup.toDF("_day", "_of_day")), day == col("_day"), "left"
        )
        .join(
            broadcast(yearly_lookup.toDF("_year", "_of_year")),
            year_key == col("_year"),
            "left",
        )
        .withColumns({name: rate[name] for name in ("rate_date", "usd_sell")})
        .drop("_day", "_of_day", "_year", "_of_year")
        .fillna({"usd_sell": float(default_rate)})
    )


def convert_to_vnd(
    rows: DataFrame, rates: DataFrame, default_rate: float = DEFAULT_RATE
) -> DataFrame:
    """Convert USD amounts in publishable rows to VND as of the event date, preserving the sign."""
    with_rates = join_last_known_rates(rows, rates, to_date("event_time"), default_rate)
    converted = usd_to_vnd(col("amount"), col("usd_sell"))
    amount = when(col("currency") == CURRENCY, converted).otherwise(col("amount"))
    return with_rates.withColumns({"amount": amount, "currency": lit("VND")}).select(
        *rows.columns
    )
