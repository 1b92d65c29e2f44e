{{classified_columns}}
SELECT * FROM classified
