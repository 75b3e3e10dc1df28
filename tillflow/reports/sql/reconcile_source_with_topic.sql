-- uses: parsed_rows
WITH records AS (
    SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'unknown') AS txn_date,
           list_transform([user_id, card_no, txn_year, txn_month, txn_day, txn_time, amount,
                           use_chip, merchant_name, merchant_city, merchant_state, zip, mcc,
                           error_text, is_fraud], lambda f: coalesce(f, '')) AS fields,
           count(*) FILTER (origin = 'source') AS s, count(*) FILTER (origin = 'topic') AS t
    FROM parsed_rows WHERE origin = 'source' OR well_formed GROUP BY 1, 2
)
SELECT txn_date, sum(s)::BIGINT AS source_rows, sum(t)::BIGINT AS topic_rows,
       sum(least(s, t))::BIGINT AS matched_rows, source_rows - matched_rows AS missing_rows,
       topic_rows - matched_rows AS surplus_rows
FROM records GROUP BY txn_date
