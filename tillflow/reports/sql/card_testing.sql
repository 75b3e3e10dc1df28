-- uses: transactions
WITH large AS (
    SELECT user_id, card_no,
           (SELECT max(p.event_time) FROM transactions p
            WHERE p.user_id = t.user_id AND p.card_no = t.card_no AND p.cents BETWEEN 1 AND 200
              AND p.event_time BETWEEN t.event_time - INTERVAL 1 HOUR AND t.event_time)
               AS probe_time,
           event_time, merchant_name, cents, fraud AS reported
    FROM transactions t WHERE has_card AND cents >= 10000
)
SELECT * FROM large WHERE probe_time IS NOT NULL
