-- uses: cte_clean_raw_flights
-- Per delivered file: its dated flights and those before or after the month it reports.
SELECT f.file_id, f.file_name,
       COUNT(r.flight_date) AS flights,
       COUNT(*) FILTER (WHERE r.flight_date < make_date(f.period_year, f.period_month, 1)) AS late,
       COUNT(*) FILTER (WHERE r.flight_date > last_day(make_date(f.period_year, f.period_month, 1))) AS early
FROM ontime_files f LEFT JOIN flights r ON r.file_id = f.file_id
GROUP BY f.file_id, f.file_name
