{{readable_tables}}
SELECT * FROM access
