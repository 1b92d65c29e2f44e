{{conformed_customers}}
