-- uses: offers_daily
SELECT strftime(event_date, '%Y-%m-%dT00:00:00') AS doc_date, * EXCLUDE (event_date)
FROM offers_daily
