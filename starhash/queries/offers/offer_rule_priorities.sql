-- uses: offer_performance_index, offer_dominant_cause
WITH triaged AS (
    SELECT offer_code, success_rate, revenue_change_pct, dominant_cause,
        CASE
            WHEN success_rate < 0.5 AND 10 * cause_failures >= 6 * failures
                AND cause_status IN ('metier_stable', 'a_verifier') THEN 2
            WHEN success_rate < 0.5 THEN 1
            WHEN success_rate < 0.7 THEN 3
            WHEN revenue_change_pct > 20 THEN 4
            WHEN revenue_change_pct < -30 THEN 5
            ELSE 6
        END AS urgency
    FROM offer_performance_index
    JOIN offer_dominant_cause USING (offer_code)
)
SELECT * EXCLUDE (urgency),
    ['technique_critique', 'taux_critique_non_technique', 'vigilance', 'opportunite', 'marketing',
        'neutre'][urgency] AS priority,
    (row_number() OVER (ORDER BY urgency, offer_code))::INTEGER AS work_rank
FROM triaged
