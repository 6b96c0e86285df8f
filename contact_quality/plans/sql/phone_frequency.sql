SELECT phone, count(phone) AS phone_count FROM universe GROUP BY phone
