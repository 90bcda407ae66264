-- uses: cte_clean_extract_flights
-- Per carrier and departure hour: arrivals with a delay, those within one minute, and their share.
SELECT carrier, CAST(substr(dep_time, 1, 2) AS INTEGER) % 24 AS hour, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE arr_delay BETWEEN -1 AND 1) AS on_time,
       (COUNT(*) FILTER (WHERE arr_delay BETWEEN -1 AND 1)) / COUNT(*) AS share
FROM flights
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
  AND regexp_full_match(dep_time, '([01][0-9]|2[0-4])[0-5][0-9]')
GROUP BY carrier, CAST(substr(dep_time, 1, 2) AS INTEGER) % 24
