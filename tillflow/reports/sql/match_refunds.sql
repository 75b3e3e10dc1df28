-- uses: charges
SELECT user_id, card_no, merchant_name, event_time AS refund_time, -cents AS refund_cents,
       (SELECT max(p.event_time) FROM charges p
        WHERE p.user_id = r.user_id AND p.card_no = r.card_no AND p.cents = -r.cents
          AND p.merchant_name = r.merchant_name
          AND p.event_time BETWEEN r.event_time - INTERVAL 30 DAY AND r.event_time) AS purchase_time
FROM charges r WHERE cents < 0
