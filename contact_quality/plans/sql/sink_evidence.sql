SELECT 'K.BMX.PE.00005.O.002' AS KPI_Name, person_id, phone, CAST(NULL AS BIGINT) AS phone_count
FROM flags WHERE f_missing AND f_active
UNION ALL
SELECT 'K.BMX.PE.00005.O.003', person_id, phone, NULL FROM flags WHERE f_bad_length AND f_active
UNION ALL
SELECT 'K.BMX.PE.00005.O.004', person_id, phone, NULL FROM flags WHERE f_digit_run AND f_active
UNION ALL
SELECT 'K.BMX.PE.00005.O.006', person_id, phone, NULL FROM flags WHERE f_sequence AND f_active
UNION ALL
SELECT 'K.BMX.PE.00005.O.007', u.person_id, u.phone, c.phone_count
FROM universe u JOIN phone_counts c ON u.phone = c.phone
WHERE c.phone_count >= 2 AND u.active_flag = 1
