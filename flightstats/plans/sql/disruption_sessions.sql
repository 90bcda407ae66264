-- uses: cte_clean_raw_flights
-- Late departures of listed files in order of time; a gap of over two hours starts a new session.
late AS (
  SELECT origin, dep_delay,
         CAST(flight_date AS TIMESTAMP) + to_microseconds(CAST(
           (CAST(crs_dep[1:2] AS BIGINT) * 60 + CAST(crs_dep[3:4] AS BIGINT)) * 60000000 + round(dep_delay * 60000000) AS BIGINT)) AS left_at
  FROM (SELECT * FROM flights WHERE regexp_full_match(crs_dep, '([01][0-9]|2[0-4])[0-5][0-9]')) f
  JOIN ontime_files m ON m.file_id = f.file_id
  WHERE length(origin) = 3 AND dep_delay >= 15 AND cancelled IS DISTINCT FROM 1
    AND CAST(m.received_at AT TIME ZONE 'UTC' AS TIMESTAMP) <= CAST(flight_date AS TIMESTAMP) + INTERVAL 90 DAY
),
marked AS (
  SELECT *, CASE WHEN left_at - lag(left_at) OVER (PARTITION BY origin ORDER BY left_at) <= INTERVAL 120 MINUTE THEN 0 ELSE 1 END AS opens
  FROM late
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY origin ORDER BY left_at, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT origin, min(left_at) AS started_at, max(left_at) AS ended_at, count(*) AS departures, max(dep_delay) AS max_delay
FROM numbered GROUP BY origin, session
