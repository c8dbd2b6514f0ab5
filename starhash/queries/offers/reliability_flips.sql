-- uses: offers_ranking
SELECT offer_code, offer_name, transactions, active_days,
    CASE
        WHEN transactions < 1000 AND active_days < 10 THEN 'both'
        WHEN transactions < 1000 THEN 'volume'
        ELSE 'days'
    END AS shortfall
FROM offers_ranking
WHERE transactions >= 100 AND NOT reliable
