-- uses: client_impact_slots, blocked_clients
WITH kinds AS (
    SELECT 'creneau_30min' AS document_type, slot AS doc_time, impacted_clients, retrying_clients
    FROM client_impact_slots
    UNION ALL BY NAME
    SELECT 'clients_bloques_par_jour' AS document_type,
        last_attempt::DATE::TIMESTAMP AS doc_time,
        count(*) AS blocked_count,
        round_even(10 * sum(failures) / count(*), 0) / 10 AS mean_failures,
        max(failures) AS max_failures
    FROM blocked_clients
    GROUP BY doc_time
    UNION ALL BY NAME
    SELECT 'synthese_globale_bloques' AS document_type,
        TIMESTAMP '2026-07-09 11:50:00' AS doc_time,
        count(*) AS blocked_total,
        round_even(10 * sum(failures) / count(*), 0) / 10 AS mean_failures,
        max(failures) AS max_failures
    FROM blocked_clients
)
SELECT document_type, doc_time, impacted_clients, retrying_clients, blocked_count, blocked_total,
    mean_failures, max_failures
FROM kinds
