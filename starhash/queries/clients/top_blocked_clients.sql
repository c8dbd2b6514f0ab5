-- uses: blocked_clients
SELECT (row_number() OVER (ORDER BY failures DESC, subscriber))::INTEGER AS client_rank, *
FROM blocked_clients
QUALIFY client_rank <= 5
