-- uses: cte_clean_extract_flights
-- The six rankings as one table: report, group label, item label, count and rank.
contributions AS (
  SELECT 'top_airports' AS report, NULL AS g1, NULL AS g2, origin AS i1, NULL AS i2 FROM flights WHERE length(origin) = 3
  UNION ALL SELECT 'top_airports', NULL, NULL, dest, NULL FROM flights WHERE length(dest) = 3
  UNION ALL SELECT 'top_carriers_on_time_arrival', NULL, NULL, carrier, NULL FROM flights
    WHERE carrier IS NOT NULL AND arr_delay > -1 AND arr_delay < 1
  UNION ALL SELECT 'top_carriers_by_origin', origin, NULL, carrier, NULL FROM flights
    WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay BETWEEN -1 AND 1
  UNION ALL SELECT 'top_destinations_by_origin', origin, NULL, dest, NULL FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay BETWEEN -1 AND 1
  UNION ALL SELECT 'top_carriers_by_route', origin, dest, carrier, NULL FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND arr_delay BETWEEN -1 AND 1
  UNION ALL SELECT 'top_routes', NULL, NULL, origin, dest FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay BETWEEN -1 AND 1
),
ranked AS (
  SELECT report, g1, g2, i1, i2, COUNT(*) AS flights,
         CAST(ROW_NUMBER() OVER (PARTITION BY report, g1, g2 ORDER BY COUNT(*) DESC, i1, i2) AS INTEGER) AS rank
  FROM contributions GROUP BY report, g1, g2, i1, i2
)
SELECT report,
       CASE WHEN report = 'top_carriers_by_route' THEN g1 || '-' || g2 ELSE g1 END AS grp,
       CASE WHEN report = 'top_routes' THEN i1 || '-' || i2 ELSE i1 END AS item,
       flights, rank
FROM ranked WHERE rank <= 10
