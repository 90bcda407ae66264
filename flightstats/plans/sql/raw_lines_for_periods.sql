-- Raw lines of the files reporting January to October 2008, split at every comma.
SELECT file_id, line_no, string_split(line, ',') AS tokens
FROM ontime_raw
WHERE file_id IN (SELECT file_id FROM ontime_files WHERE period_year = 2008 AND period_month BETWEEN 1 AND 10)
