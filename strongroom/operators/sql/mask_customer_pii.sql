WITH c AS ({{conformed_customers}})
SELECT customer_id, ssn, 'XXX-XX-' || right(ssn, 4) AS ssn_masked,
       email, '***@' || string_split(email, '@')[2] AS email_masked,
       phone, 'XXX-XXX-' || right(phone, 4) AS phone_masked
FROM c
