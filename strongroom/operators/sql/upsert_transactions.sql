{{conformed_latest_transactions}}
