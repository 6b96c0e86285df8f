SELECT portfolio, person_id, phone, phone_persons, has_digit_run
FROM (SELECT DISTINCT portfolio, person_id, phone,
             regexp_matches(phone, '(0{5,}|1{5,}|2{5,}|3{5,}|4{5,}|5{5,}|6{5,}|7{5,}|8{5,}|9{5,})') AS has_digit_run
      FROM universe WHERE phone IS NOT NULL)
JOIN (SELECT phone, count(DISTINCT person_id) AS phone_persons FROM universe GROUP BY phone) USING (phone)
WHERE phone_persons >= 10 OR has_digit_run
