-- Raw lines narrowed to the eleven fields by position; blank fields null, text kept.
SELECT file_id, line_no,
       CASE WHEN regexp_full_match(t[8], '[\x00-\x20]*') THEN NULL ELSE t[8] END AS airline_id,
       CASE WHEN regexp_full_match(t[9], '[\x00-\x20]*') THEN NULL ELSE t[9] END AS carrier,
       CASE WHEN regexp_full_match(t[11], '[\x00-\x20]*') THEN NULL ELSE t[11] END AS flight_num,
       CASE WHEN regexp_full_match(t[6], '[\x00-\x20]*') THEN NULL ELSE t[6] END AS flight_date,
       CASE WHEN regexp_full_match(t[12], '[\x00-\x20]*') THEN NULL ELSE t[12] END AS origin,
       CASE WHEN regexp_full_match(t[19], '[\x00-\x20]*') THEN NULL ELSE t[19] END AS dest,
       CASE WHEN regexp_full_match(t[26], '[\x00-\x20]*') THEN NULL ELSE t[26] END AS dep_time,
       CASE WHEN regexp_full_match(t[28], '[\x00-\x20]*') THEN NULL ELSE t[28] END AS dep_delay,
       CASE WHEN regexp_full_match(t[37], '[\x00-\x20]*') THEN NULL ELSE t[37] END AS arr_time,
       CASE WHEN regexp_full_match(t[39], '[\x00-\x20]*') THEN NULL ELSE t[39] END AS arr_delay,
       CASE WHEN regexp_full_match(t[42], '[\x00-\x20]*') THEN NULL ELSE t[42] END AS cancelled
FROM (SELECT file_id, line_no, string_split(line, ',') AS t FROM ontime_raw)
