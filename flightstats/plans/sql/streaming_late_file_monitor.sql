-- Per reported month: files, files received more than 60 days after the next month began, latest receipt.
SELECT period_year, period_month, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE epoch_us(received_at) >
         ((CAST(make_date(period_year, period_month, 1) + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') + 60)
         * CAST(86400000000 AS BIGINT)) AS late_files,
       CAST(max(received_at) AS TIMESTAMP) AS last_received
FROM ontime_files
GROUP BY period_year, period_month
