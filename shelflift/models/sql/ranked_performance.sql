-- Raw performance rows, numbered within their record; staging keeps number 1.
SELECT *,
    row_number() OVER (PARTITION BY performance_id ORDER BY load_seq) AS copy_number,
    count(*) OVER (PARTITION BY performance_id) AS copies
FROM marketing_performance_raw
