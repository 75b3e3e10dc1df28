"""Merchant tables: incrementally loaded daily totals and SCD Type 2 category code history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    min_by,
    struct,
    to_date,
    trunc,
)

from tillflow.functions.text import non_empty, or_empty
from tillflow.functions.times import month_start
from tillflow.operators.payments import prepare_spending, filter_valid_time
from tillflow.scratch import ScratchTable, create_scratch_folder
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import read_table
from tillflow.sources.versioned import VersionedTable


def open_daily_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of totals per day and merchant. It is empty until a load is merged."""
    schema = (
        "txn_date date, merchant_name string, txn_count bigint, total_vnd double, loads int, "
        "last_landed_at timestamp"
    )
    return KeyedTable(spark, path, schema, ["txn_date", "merchant_name"])


def merge_load(totals: KeyedTable, landed_df: DataFrame, load_id: str) -> None:
    """Merge one load of landed rows into the daily totals, skipping it if already merged.

    Reads only the stored dates present in the load and writes only the affected keys.
    """
    if totals.has_load(load_id):
        return
    load_totals = (
        prepare_spending(landed_df)
        .groupBy(
            to_date("event_time").alias("txn_date"),
            or_empty("merchant_name").alias("merchant_name"),
        )
        .agg(
            count("*").alias("txn_count"),
            F.sum("vnd").alias("total_vnd"),
            lit(1).alias("loads"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    measures = {
        "txn_count": F.sum,
        "total_vnd": F.sum,
        "loads": F.sum,
        "last_landed_at": F.max,
    }
    staged = ScratchTable(load_totals, days=collect_set(col("txn_date").cast("string")))
    with staged as staged_df:
        date_literals = (
            ", ".join(f"DATE '{day}'" for day in staged.measures["days"]) or "NULL"
        )
        totals.accumulate(
            staged_df, measures, load_id, within=expr(f"txn_date IN ({date_literals})")
        )


def merge_daily_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily merchant totals from landed rows, with one load per `landed_at` quarter.

    The last load is then replayed to simulate a scheduler retrying a run with an unknown outcome.
    """
    landed_df = read_table(spark, data_dir, "landed_transactions")
    totals = open_daily_totals_table(spark, create_scratch_folder(spark))
    quarter = trunc(to_date("landed_at"), "quarter")
    quarter_starts = sorted(
        start for (start,) in landed_df.select(quarter).distinct().collect()
    )
    for start in quarter_starts + quarter_starts[-1:]:
        start_ts, end_ts = (
            add_months(lit(start), months).cast("timestamp") for months in (0, 3)
        )
        load_df = landed_df.where(
            (col("landed_at") >= start_ts) & (col("landed_at") < end_ts)
        )
        merge_load(totals, load_df, start.isoformat())
    return totals.read()


def build_category_versions(raw_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each merchant's most frequent monthly category code.

    The windows run over one row per merchant and month. The current version has a null `valid_to`.
    """
    mcc_counts = (
        filter_valid_time(raw_df.where(non_empty("merchant_name") & non_empty("mcc")))
        .groupBy("merchant_name", month_start("event_time").alias("month"), "mcc")
        .count()
    )
    monthly_mcc = mcc_counts.groupBy("merchant_name", "month").agg(
        min_by("mcc", struct(-col("count"), "mcc")).alias("mcc"),
        F.sum("count").alias("count"),
    )
    month_window = Window.partitionBy("merchant_name").orderBy("month")
    version_window = Window.partitionBy("merchant_name").orderBy("version_no")
    return (
        monthly_mcc.withColumn(
            "changed", ~col("mcc").eqNullSafe(lag("mcc").over(month_window))
        )
        .withColumn("version_no", count_if("changed").over(month_window).cast("int"))
        .groupBy("merchant_name", "version_no", "mcc")
        .agg(F.min("month").alias("valid_from"), F.sum("count").alias("txn_count"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "merchant_name", "version_no", "mcc", "valid_from", "valid_to", "txn_count"
        )
    )


def write_merchant_dimension(raw_df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with the output of `build_category_versions` and return it."""
    table = VersionedTable(raw_df.sparkSession, table_path)
    return table.read(table.replace(build_category_versions(raw_df)))


def merchant_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant dimension with the validity period of each category code."""
    raw_df = read_table(spark, data_dir, "card_transactions")
    return write_merchant_dimension(raw_df, create_scratch_folder(spark))
