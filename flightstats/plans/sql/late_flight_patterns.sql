-- uses: cte_clean_raw_flights
-- Counts of every choice of conditions, less those that a simpler pattern explains as well.
ranked AS (
  SELECT f.*, ROW_NUMBER() OVER (
           PARTITION BY carrier, flight_num, flight_date, origin
           ORDER BY m.received_at DESC, f.file_id DESC, f.line_no DESC) AS version_rank
  FROM flights f JOIN ontime_files m ON m.file_id = f.file_id
  WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND flight_date IS NOT NULL AND origin IS NOT NULL
),
input AS (
  SELECT carrier, origin, dest, CAST(isodow(flight_date) AS INT) AS weekday, CAST(crs_dep[1:2] AS INT) AS hour, arr_delay >= 15 AS is_late
  FROM (SELECT * FROM ranked WHERE regexp_full_match(crs_dep, '([01][0-9]|2[0-4])[0-5][0-9]'))
  WHERE version_rank = 1 AND length(origin) = 3 AND length(dest) = 3 AND arr_delay IS NOT NULL
),
whole AS (SELECT count(*) AS n, count(*) FILTER (is_late) AS l FROM input),
patterns AS (
  SELECT carrier, origin, dest, weekday, hour, count(*) AS flights, count(*) FILTER (is_late) AS late
  FROM input GROUP BY CUBE (carrier, origin, dest, weekday, hour)
  HAVING count(*) >= 50 AND GROUPING(carrier, origin, dest, weekday, hour) < 31
)
SELECT carrier, origin, dest, weekday, hour, flights, late, late / flights / (l / n) AS lift
FROM patterns p, whole
WHERE l > 0 AND 2 * late * n >= 3 * flights * l AND NOT EXISTS (
  SELECT 1 FROM patterns s
  WHERE (s.carrier IS NULL OR s.carrier = p.carrier) AND (s.origin IS NULL OR s.origin = p.origin)
    AND (s.dest IS NULL OR s.dest = p.dest) AND (s.weekday IS NULL OR s.weekday = p.weekday)
    AND (s.hour IS NULL OR s.hour = p.hour)
    AND (s.carrier, s.origin, s.dest, s.weekday, s.hour) IS DISTINCT FROM (p.carrier, p.origin, p.dest, p.weekday, p.hour)
    AND s.late * p.flights >= p.late * s.flights)
