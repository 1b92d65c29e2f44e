SELECT principal,
       bool_or(group_name IN ('compliance_officers', 'data_engineers', 'admins')) AS privileged,
       bool_or(group_name = 'fraud_investigators') AS investigator,
       list_sort(list_distinct(list(group_name))) AS groups
FROM group_members GROUP BY principal
