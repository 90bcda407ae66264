-- uses: cte_clean_extract_flights
-- Carrier and airline id pairs where either side maps to more than one of the other.
pairs AS (
  SELECT carrier, airline_id, COUNT(*) AS flights FROM flights
  WHERE carrier IS NOT NULL AND airline_id IS NOT NULL GROUP BY carrier, airline_id
)
SELECT carrier, airline_id, flights FROM pairs p
WHERE (SELECT COUNT(*) FROM pairs q WHERE q.carrier = p.carrier) > 1
   OR (SELECT COUNT(*) FROM pairs q WHERE q.airline_id = p.airline_id) > 1
