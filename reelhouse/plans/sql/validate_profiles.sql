SELECT user_id, count(*) AS listed, count(rating) AS rated_count,
       CASE WHEN count(rating) < 10 THEN 'too_few'
            WHEN coalesce(bool_or(rating < 0.5 OR rating > 5), false) THEN 'out_of_range'
            WHEN coalesce(bool_or(rating % 0.5 <> 0), false) THEN 'off_step'
            ELSE 'valid' END AS status
FROM profiles GROUP BY user_id
