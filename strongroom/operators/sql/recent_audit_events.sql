SELECT event_time, user_identity.email AS user_email, action_name,
       request_params['full_name_arg'] AS object_name
FROM audit_events
WHERE service_name = 'catalog' AND starts_with(request_params['full_name_arg'], 'corebank')
ORDER BY event_time DESC, user_email ASC NULLS FIRST, action_name ASC NULLS FIRST,
         object_name ASC NULLS FIRST
LIMIT 100
