SELECT * FROM customers_raw
