-- uses: described_alerts
SELECT * EXCLUDE (described_at) FROM described_alerts WHERE described_at = 'slot'
