SELECT user_identity.email AS principal, CAST(event_time AS DATE) AS event_date,
       count(*) AS denied_count, count(DISTINCT request_params['full_name_arg']) AS distinct_objects
FROM (SELECT DISTINCT ON (event_id) * FROM audit_events WHERE status_code = 403) e
GROUP BY 1, 2
