-- uses: cte_valid_counts
-- Valid key-and-count lines: exactly one tab, a non-empty key, a count of digits that fits a bigint.
SELECT file_name, line_no, kind, key, flights FROM valid_counts
