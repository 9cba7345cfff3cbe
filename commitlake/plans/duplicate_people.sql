-- People sharing an exact name, or a non-empty email, under distinct ids.
WITH names AS (SELECT DISTINCT name AS value, id FROM committers WHERE name IS NOT NULL AND id IS NOT NULL),
     mails AS (SELECT DISTINCT email AS value, id FROM committers
               WHERE email IS NOT NULL AND email <> '' AND id IS NOT NULL)
SELECT 'name' AS kind, value, id, CAST(count(*) OVER (PARTITION BY value) AS BIGINT) AS holders
FROM names QUALIFY count(*) OVER (PARTITION BY value) >= 2
UNION ALL
SELECT 'email', value, id, CAST(count(*) OVER (PARTITION BY value) AS BIGINT)
FROM mails QUALIFY count(*) OVER (PARTITION BY value) >= 2
