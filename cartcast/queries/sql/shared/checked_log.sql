-- Every log row with its time, which is null unless it is written exactly as yyyy-MM-dd HH.
SELECT *,
       CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])') AND event_time >= '0001'
            THEN try_strptime(event_time, '%Y-%m-%d %H') END AS ts
FROM behavior_log
