-- uses: cte_clean_extract_flights
-- A period starts in a month whose known month before lacks the route.
monthly AS (
  SELECT origin, dest, CAST(date_trunc('month', flight_date) AS DATE) AS month, COUNT(*) AS n
  FROM flights
  WHERE flight_date IS NOT NULL AND length(origin) = 3 AND length(dest) = 3 AND cancelled IS DISTINCT FROM 1
  GROUP BY ALL
),
known AS (
  SELECT month, LAG(month) OVER (ORDER BY month) AS month_before FROM (SELECT DISTINCT month FROM monthly)
),
marked AS (
  SELECT m.*, SUM(CASE WHEN b.month IS NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY m.origin, m.dest ORDER BY m.month) AS period
  FROM monthly m JOIN known k ON k.month = m.month
  LEFT JOIN monthly b ON b.origin = m.origin AND b.dest = m.dest AND b.month = k.month_before
)
SELECT origin, dest, MIN(month) AS first_month, MAX(month) AS last_month,
       COUNT(*) AS months, CAST(SUM(n) AS BIGINT) AS flights
FROM marked GROUP BY origin, dest, period
