-- uses: kpi_daily
SELECT * FROM kpi_daily
