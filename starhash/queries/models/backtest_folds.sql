-- uses: fold_rows
SELECT scheme, fold,
    count(*) FILTER (NOT is_test) AS train_rows,
    count(*) FILTER (is_test) AS test_rows,
    min(slot) FILTER (NOT is_test) AS train_start,
    max(slot) FILTER (NOT is_test) AS train_end,
    min(slot) FILTER (is_test) AS test_start,
    max(slot) FILTER (is_test) AS test_end
FROM fold_rows
GROUP BY scheme, fold
HAVING train_rows > 0 AND test_rows > 0
