-- uses: classified_failures
SELECT f.cause, count(*) AS failures, f.cause_status,
    f.cause_status = 'technique_ponctuelle' AS is_technical,
    CASE WHEN listed.cause IS NOT NULL THEN coalesce(listed.interpretation, '') ELSE
        'Cause non repertoriee dans la classification de reference - statut incertain, a valider.'
    END AS interpretation
FROM classified_failures f
LEFT JOIN cause_classes listed ON f.cause = listed.cause
GROUP BY ALL
