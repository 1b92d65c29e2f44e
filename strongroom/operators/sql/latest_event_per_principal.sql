SELECT principal, event_time, service_name, action_name, object_name FROM (
  SELECT user_identity.email AS principal, event_time, service_name, action_name,
         request_params['full_name_arg'] AS object_name,
         row_number() OVER (PARTITION BY user_identity.email
                            ORDER BY event_time DESC NULLS LAST, service_name ASC NULLS FIRST,
                                     action_name ASC NULLS FIRST,
                                     request_params['full_name_arg'] ASC NULLS FIRST) AS rn
  FROM audit_events WHERE user_identity.email IS NOT NULL) x
WHERE rn = 1
