-- uses: cte_clean_extract_flights
-- Extracted records read into the typed flights schema.
SELECT * FROM flights
