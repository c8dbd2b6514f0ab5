-- uses: blocked_clients
SELECT * FROM blocked_clients
