-- uses: cte_clean_extract_flights
-- Departures per clock hour of dep_time (HHmm, 24 read as 0) at each valid origin.
SELECT origin, CAST(substr(dep_time, 1, 2) AS INTEGER) % 24 AS hour, COUNT(*) AS departures
FROM flights
WHERE length(origin) = 3 AND regexp_full_match(dep_time, '([01][0-9]|2[0-4])[0-5][0-9]')
GROUP BY origin, CAST(substr(dep_time, 1, 2) AS INTEGER) % 24
