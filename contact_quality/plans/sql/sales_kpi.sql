SELECT first_name, second_name,
       sum(CASE WHEN regexp_full_match(total_sales, '([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(total_sales AS DOUBLE) END) AS KPI_Sales
FROM seller_ledger GROUP BY first_name, second_name
