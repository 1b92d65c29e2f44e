{{latest_transaction_arrivals}}
