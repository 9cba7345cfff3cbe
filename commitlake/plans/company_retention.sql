-- Per company and year: authors active, retained from the year before, and active for the first time.
WITH active AS (
  SELECT DISTINCT co.name AS company, year(c.dt) AS year, c.author_id
  FROM commits c
  JOIN committers p ON c.author_id = p.id
  JOIN companies co ON p.company_id = co.id
  WHERE c.author_id IS NOT NULL AND c.dt IS NOT NULL
)
SELECT a.company, CAST(a.year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS authors,
       CAST(count(b.author_id) AS BIGINT) AS retained,
       CAST(count(*) FILTER (WHERE a.year = f.year) AS BIGINT) AS new_authors
FROM active a
JOIN (SELECT company, author_id, min(year) AS year FROM active GROUP BY ALL) f
  ON f.company IS NOT DISTINCT FROM a.company AND f.author_id = a.author_id
LEFT JOIN active b ON b.company = a.company AND b.year = a.year - 1 AND b.author_id = a.author_id
GROUP BY a.company, a.year
ORDER BY a.company, year
