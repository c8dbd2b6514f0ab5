-- uses: offer_performance_index, client_impact_slots, blocked_clients
SELECT
    (SELECT count(*) FROM offers_ranking) AS offers,
    (SELECT count(*) FROM offers_ranking WHERE reliable) AS reliable_offers,
    (SELECT count(*) FROM offers_trend WHERE NOT reliable) AS non_evaluable_offers,
    (SELECT count(*) FROM offer_performance_index) AS indexed_offers,
    (SELECT count(*) FROM offers_trend ANTI JOIN offer_performance_index USING (offer_code))
        AS left_out_offers,
    (SELECT count(*) FROM client_impact_slots) AS failure_slots,
    (SELECT max(impacted_clients) FROM client_impact_slots) AS peak_impacted_clients,
    (SELECT slot FROM client_impact_slots ORDER BY impacted_clients DESC, slot LIMIT 1)
        AS peak_slot,
    (SELECT count(*) FROM blocked_clients) AS blocked_total
