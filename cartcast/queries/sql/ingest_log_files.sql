-- Each distinct delivered log line with its status and, if that is ok, its event.
WITH split AS (
    SELECT DISTINCT file_name, line_no, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS f FROM log_lines
),
typed AS (
    SELECT *,
           if(regexp_full_match(f[1], '[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
           if(regexp_full_match(f[2], '[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
           if(regexp_full_match(f[3], '[1-4]'), try_cast(f[3] AS INT), NULL) AS behavior,
           if(regexp_full_match(f[5], '[0-9]+'), try_cast(f[5] AS BIGINT), NULL) AS category_id,
           if(regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])') AND f[6] >= '0001',
              try_strptime(f[6], '%Y-%m-%d %H'), NULL) AS ts,
           ts::DATE AS event_date,
           CASE WHEN f IS NULL OR len(f) <> 6 THEN 'bad_fields'
                WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'bad_id'
                WHEN behavior IS NULL THEN 'bad_behavior'
                WHEN ts IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM split
)
SELECT file_name, line_no, status,
       CASE WHEN status = 'ok' THEN COLUMNS('^(user_id|item_id|behavior|category_id|ts|event_date)$') END AS "\1"
FROM typed
