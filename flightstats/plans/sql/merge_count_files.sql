-- uses: cte_valid_counts
-- One total per kind and key over all valid count lines.
SELECT kind, key, flights FROM merged_counts
