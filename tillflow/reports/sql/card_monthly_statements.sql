-- uses: transactions
SELECT user_id, card_no, date_trunc('month', event_time)::DATE AS month_start,
       count(*) AS txn_count, sum(greatest(cents, 0))::BIGINT AS purchase_cents,
       sum(greatest(-cents, 0))::BIGINT AS refund_cents,
       sum(if(fraud, cents, 0))::BIGINT AS disputed_cents,
       (sum(sum(cents)) OVER (PARTITION BY user_id, card_no ORDER BY month_start))::BIGINT
           AS balance_cents
FROM transactions WHERE has_card AND event_time IS NOT NULL AND cents IS NOT NULL AND NOT failed
GROUP BY 1, 2, 3
