-- Hashes stored under two or more repository ids.
SELECT c.hash, CAST(count(DISTINCT c.repo_id) AS BIGINT) AS repos,
       list_sort(list_distinct(list(r.path) FILTER (WHERE r.path IS NOT NULL))) AS paths,
       CAST(count(*) AS BIGINT) AS rows
FROM commits c LEFT JOIN repositories r ON c.repo_id = r.id
GROUP BY c.hash
HAVING count(DISTINCT c.repo_id) >= 2
