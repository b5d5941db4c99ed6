-- The ledger of delivered files.
SELECT file_name, count(*) AS line_count, count(ts) AS ok_lines, count(*) - count(ts) AS rejected_lines,
       count(*) FILTER (closed_at > ts + INTERVAL 24 HOUR) AS late_lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM ingest_log_files JOIN (SELECT DISTINCT file_name, line_no, closed_at FROM log_lines) USING (file_name, line_no)
GROUP BY ALL
