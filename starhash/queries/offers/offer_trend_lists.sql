-- uses: offers_trend
SELECT revenue_trend,
    (row_number() OVER (PARTITION BY revenue_trend ORDER BY revenue_change_pct DESC, offer_code)
    )::INTEGER AS list_rank,
    offer_code, offer_name, transactions, revenue_change_pct
FROM offers_trend
WHERE revenue_trend IN ('hausse', 'baisse')
