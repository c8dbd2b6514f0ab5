-- Each offer slot against the same offer 24 hours earlier.
-- uses: offer_slot_series
SELECT today.offer_code, today.slot, today.failures,
    (earlier.revenue * 100)::BIGINT AS earlier_cents,
    (today.revenue * 100)::BIGINT - earlier_cents AS gap_cents,
    ((today.failure_rate - earlier.failure_rate) * 10000)::BIGINT AS gap_points
FROM offer_slot_series today
JOIN offer_slot_series earlier
    ON earlier.offer_code = today.offer_code AND earlier.slot = today.slot - INTERVAL 24 HOUR
