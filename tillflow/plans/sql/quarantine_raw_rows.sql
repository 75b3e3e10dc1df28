-- uses: transactions
SELECT user_id, card_no, txn_year, txn_month, txn_day, txn_time, amount, use_chip, merchant_name,
       merchant_city, merchant_state, zip, mcc, error_text, is_fraud,
       concat_ws(',', CASE WHEN is_fraud IS DISTINCT FROM 'No' THEN 'not_cleared' END,
                      CASE WHEN error_text <> '' THEN 'has_error' END,
                      CASE WHEN NOT complete THEN 'missing_time'
                           WHEN event_time IS NULL THEN 'invalid_time' END,
                      CASE WHEN usd IS NULL THEN 'bad_amount' END) AS reasons
FROM transactions WHERE reasons <> ''
