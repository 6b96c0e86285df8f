SELECT phone, count(*) AS est_rows
FROM universe
WHERE phone IS NOT NULL
GROUP BY phone
HAVING count(*) >= 0.001 * (SELECT count(*) FROM universe)
