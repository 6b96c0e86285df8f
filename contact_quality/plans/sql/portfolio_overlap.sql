SELECT customer_id, count(DISTINCT portfolio) AS portfolio_count, count(*) AS member_rows
FROM members WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT portfolio) >= 2
