SELECT customer_id, portfolio, active_flag FROM members
