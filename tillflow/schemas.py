"""Column names and types.

All internal column names are snake_case. The external names used by files, messages and report
endpoints appear only at I/O boundaries, through the mappings below.
"""

from __future__ import annotations

# Column -> field name in the source CSV and in topic messages, in source order.
SOURCE_FIELDS = {
    "user_id": "User",
    "card_no": "Card",
    "txn_year": "Year",
    "txn_month": "Month",
    "txn_day": "Day",
    "txn_time": "Time",
    "amount": "Amount",
    "use_chip": "Use Chip",
    "merchant_name": "Merchant Name",
    "merchant_city": "Merchant City",
    "merchant_state": "Merchant State",
    "zip": "Zip",
    "mcc": "MCC",
    "error_text": "Errors?",
    "is_fraud": "Is Fraud?",
}

# Column -> header name in exported batches.
EXPORT_FIELDS = {
    "user_id": "User",
    "card_no": "Card",
    "event_time": "event_time",
    "event_hour": "Hour",
    "day_label": "DayOfWeek",
    "amount_vnd": "Amount",
    "merchant_name": "Merchant Name",
    "merchant_city": "Merchant City",
    "error_text": "Errors",
    "is_fraud": "Is Fraud",
}

# Column -> field name that report endpoints expect, for the basic and full report formats.
BASIC_REPORT_FIELDS = {
    "user_num": "User",
    "date_time": "Date&Time",
    "amount": "Amount",
    "merchant_name": "Merchant Name",
    "merchant_city": "Merchant City",
    "error_text": "Errors?",
    "is_fraud": "Is Fraud?",
    "txn_date": "TxnDate",
    "txn_hour": "Hour",
}
FULL_REPORT_FIELDS = {
    **BASIC_REPORT_FIELDS,
    "bucket_60min": "TimeBucket60Min",
    "bucket_2h": "TimeBucket2H",
    "weekday_num": "DayOfWeekNum",
    "weekday_name": "DayOfWeekName",
    "is_weekend": "IsWeekend",
    "has_error": "HasErrorFlag",
    "fraud_flag": "IsFraudFlag",
}

CURATED_TYPES = dict.fromkeys(EXPORT_FIELDS, "string") | {
    "event_time": "timestamp",
    "event_hour": "int",
    "amount_vnd": "double",
}
REPORT_TYPES = (
    dict.fromkeys(FULL_REPORT_FIELDS, "string")
    | dict.fromkeys(["user_num", "amount"], "double")
    | dict.fromkeys(
        ["txn_hour", "weekday_num", "is_weekend", "has_error", "fraud_flag"], "int"
    )
)

RAW_COLUMNS = tuple(SOURCE_FIELDS)
CURATED_COLUMNS = tuple(EXPORT_FIELDS)
TIME_PARTS = ("txn_year", "txn_month", "txn_day", "txn_time")
CARD_KEY_COLUMNS = ("user_id", "card_no")
TOPIC_POSITION_COLUMNS = ("partition_no", "msg_offset")

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
CURATED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CURATED_TYPES.items()
)
MESSAGE_SCHEMA = "partition_no bigint, msg_offset bigint, sent_at timestamp, msg_key binary, msg_value binary"

TABLE_SCHEMAS = {
    "card_transactions": RAW_SCHEMA,
    "card_messages": MESSAGE_SCHEMA,
    "landed_transactions": f"file_name string, landed_at timestamp, {CURATED_SCHEMA}",
    "batch_files": "file_name string, modified_at timestamp, file_text string",
    "batch_changes": (
        "change_id bigint, file_name string, changed_at timestamp, action string, file_text string"
    ),
    "rate_payloads": "fetch_id bigint, fetched_at timestamp, http_status int, payload string",
    "rate_pages": "fetch_id bigint, fetched_at timestamp, html string",
    "rate_cache": "cache_date string, usd_sell double",
    "push_marks": "destination string, mark_text string",
    "send_log": "run_id bigint, row_no bigint, attempt int, logged_at timestamp, outcome string",
    "push_log": (
        "run_id bigint, batch_no bigint, destination string, sent_at timestamp, n_rows int, "
        "http_status int, response_text string"
    ),
}
