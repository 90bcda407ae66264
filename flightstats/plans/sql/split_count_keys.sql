-- uses: cte_valid_counts
-- Valid count lines with composite keys split into origin, destination and carrier.
SELECT file_name, line_no, kind, origin,
       CASE WHEN kind = 'route' THEN rest
            WHEN kind = 'route_carrier' THEN
              CASE WHEN strpos(rest, '--') > 0 THEN substr(rest, 1, strpos(rest, '--') - 1) ELSE rest END
       END AS dest,
       CASE WHEN kind = 'origin_carrier' THEN rest
            WHEN kind = 'route_carrier' AND strpos(rest, '--') > 0 THEN substr(rest, strpos(rest, '--') + 2)
       END AS carrier,
       flights
FROM split_counts
