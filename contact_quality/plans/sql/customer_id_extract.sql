SELECT customer_id AS ID_CLIENTE FROM members
