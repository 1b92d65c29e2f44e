{{conformed_accounts}}
