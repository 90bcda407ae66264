-- uses: cte_clean_raw_flights
-- Numbers of copies of every record on both sides, summed up per month.
extracted AS (WITH {{cte_clean_extract_flights}} SELECT * FROM flights),
sides AS (
  SELECT airline_id, carrier, flight_num, flight_date, origin, dest, dep_time, dep_delay, arr_time, arr_delay, cancelled, 1 AS r
  FROM (SELECT DISTINCT ON (file_id, line_no) * FROM flights)
  UNION ALL
  SELECT airline_id, carrier, flight_num, flight_date, origin, dest, dep_time, dep_delay, arr_time, arr_delay, cancelled, 0 AS r
  FROM extracted
),
copies AS (
  SELECT flight_date, CAST(sum(r) AS BIGINT) AS raw_n, CAST(sum(1 - r) AS BIGINT) AS extract_n
  FROM sides GROUP BY flight_date, airline_id, carrier, flight_num, origin, dest, dep_time, dep_delay, arr_time, arr_delay, cancelled
)
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, CAST(sum(raw_n) AS BIGINT) AS raw_records,
       CAST(sum(extract_n) AS BIGINT) AS extract_records, CAST(sum(least(raw_n, extract_n)) AS BIGINT) AS matched,
       CAST(sum(raw_n - least(raw_n, extract_n)) AS BIGINT) AS missing,
       CAST(sum(extract_n - least(raw_n, extract_n)) AS BIGINT) AS extra
FROM copies GROUP BY month
