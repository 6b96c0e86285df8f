SELECT first_name, second_name, total_sales FROM seller_ledger
