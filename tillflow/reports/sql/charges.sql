-- uses: transactions
-- The transactions that went through, with everything that identifies a charge.
SELECT user_id, card_no, merchant_name, cents, event_time FROM transactions
WHERE has_card AND merchant_name <> '' AND event_time IS NOT NULL AND cents IS NOT NULL
  AND NOT failed
