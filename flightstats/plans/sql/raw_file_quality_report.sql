-- uses: cte_raw_checks
-- Per raw file: lines, header, blank and short lines, and lines beyond the distinct ones.
SELECT file_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE is_header) AS header_lines,
       COUNT(*) FILTER (WHERE NOT is_header AND is_blank) AS blank_lines,
       COUNT(*) FILTER (WHERE NOT is_header AND NOT is_blank AND is_short) AS short_lines,
       COUNT(*) - COUNT(DISTINCT line) AS extra_copies
FROM raw_checks GROUP BY file_id
