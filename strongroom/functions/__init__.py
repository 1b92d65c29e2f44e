"""Column expressions: fraud rules, masks, text tidying and time buckets."""
