{{silver}}, {{customer_360_of_silver}}
