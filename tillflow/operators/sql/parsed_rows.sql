-- uses: message_fields
-- Source rows and messages, with the values that their text fields stand for.
WITH both_sides AS (
    SELECT 'source' AS origin, * FROM card_transactions
    UNION ALL BY NAME
    SELECT 'topic' AS origin, * FROM message_fields
), stripped AS (
    SELECT *, trim(translate(amount, '$,', ''), e' \t\r\n') AS figure FROM both_sides
)
SELECT * EXCLUDE (figure),
       CASE WHEN regexp_full_match(txn_year, '\d{4}') AND txn_year <> '0000'
             AND regexp_full_match(txn_month, '\d\d?') AND regexp_full_match(txn_day, '\d\d?')
             AND regexp_full_match(txn_time, '([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(concat_ws(' ', txn_year, txn_month, txn_day, txn_time),
                              '%Y %m %d %H:%M')
       END AS event_time,
       CASE WHEN regexp_full_match(figure, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(figure AS DOUBLE)) THEN figure::DOUBLE
       END AS usd,
       CASE WHEN abs(usd) < 1e12 THEN round_even(figure::DECIMAL(28, 14) * 100, 0)::BIGINT
       END AS cents,
       coalesce(round_even(abs(usd) * 25000, 0), 0) AS default_vnd,
       lower(trim(coalesce(is_fraud, ''), e' \t\r\n')) IN ('yes', 'true', '1') AS fraud,
       lower(trim(coalesce(error_text, ''), e' \t\r\n'))
           NOT IN ('', 'no', 'none', 'false') AS failed,
       lower(trim(coalesce(merchant_city, ''), e' \t\r\n')) AS city,
       lower(trim(coalesce(use_chip, ''), e' \t\r\n')) AS channel,
       coalesce(user_id <> '' AND card_no <> '', false) AS has_card,
       coalesce(txn_year <> '' AND txn_month <> '' AND txn_day <> '' AND txn_time <> '', false)
           AS complete,
       complete AND coalesce(is_fraud, '') = 'No' AND coalesce(error_text, '') = '' AS clean
FROM stripped
