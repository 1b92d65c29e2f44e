{{conformed_transactions}}
