-- uses: cte_raw_checks
-- Raw lines that cannot yield a usable flight, with the first reason that applies.
SELECT * FROM (
  SELECT file_id, line_no,
         CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank' WHEN is_short THEN 'short'
              WHEN bad_date THEN 'bad_date' WHEN bad_airport THEN 'bad_airport'
              WHEN bad_number THEN 'bad_number' END AS reason,
         line
  FROM raw_checks
) WHERE reason IS NOT NULL
