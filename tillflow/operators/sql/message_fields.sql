-- Every message with its 15 fields, which are null unless it is one whole JSON object.
WITH texts AS (
    SELECT partition_no, msg_offset, sent_at, try(decode(msg_value)) AS text FROM card_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS j
    FROM texts
)
SELECT partition_no, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at,
       j IS NOT NULL AS well_formed,
       j ->> 'User' AS user_id, j ->> 'Card' AS card_no,
       j ->> 'Year' AS txn_year, j ->> 'Month' AS txn_month, j ->> 'Day' AS txn_day,
       j ->> 'Time' AS txn_time, j ->> 'Amount' AS amount, j ->> 'Use Chip' AS use_chip,
       j ->> 'Merchant Name' AS merchant_name, j ->> 'Merchant City' AS merchant_city,
       j ->> 'Merchant State' AS merchant_state, j ->> 'Zip' AS zip, j ->> 'MCC' AS mcc,
       j ->> 'Errors?' AS error_text, j ->> 'Is Fraud?' AS is_fraud
FROM objects
