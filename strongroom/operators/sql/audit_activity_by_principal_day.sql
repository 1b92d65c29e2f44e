SELECT user_identity.email AS principal, CAST(event_time AS DATE) AS event_date, service_name,
       count(*) AS events, count(DISTINCT action_name) AS actions,
       count(*) FILTER (status_code >= 400) AS failures
FROM (SELECT DISTINCT ON (event_id) * FROM audit_events) e
GROUP BY 1, 2, 3
