-- uses: cte_clean_raw_flights
-- For every file, the ranking over all files so far, and its difference from the one before.
files AS (SELECT *, ROW_NUMBER() OVER (ORDER BY received_at, file_id) AS number FROM ontime_files),
so_far AS (
  SELECT n.number, f.carrier, f.arr_delay
  FROM files n JOIN files m ON m.number <= n.number JOIN flights f ON f.file_id = m.file_id
  WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND flight_date IS NOT NULL AND origin IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY n.number, carrier, flight_num, flight_date, origin
                             ORDER BY m.number DESC, f.line_no DESC) = 1
),
counts AS (SELECT number, carrier, count(*) FILTER (arr_delay > -1 AND arr_delay < 1) AS flights FROM so_far GROUP BY ALL),
places AS (
  SELECT *, CASE WHEN flights > 0 AND ROW_NUMBER() OVER (PARTITION BY number ORDER BY flights DESC, carrier) <= 10
            THEN CAST(ROW_NUMBER() OVER (PARTITION BY number ORDER BY flights DESC, carrier) AS INT) END AS new_rank
  FROM counts
),
moves AS (SELECT *, lag(new_rank) OVER (PARTITION BY carrier ORDER BY number) AS old_rank FROM places)
SELECT file_id, carrier, old_rank, new_rank, flights
FROM moves JOIN files USING (number) WHERE old_rank IS DISTINCT FROM new_rank
