-- Per reviewer and author person: commits one reviewed for the other, and repositories.
WITH people AS (
  SELECT id, arg_min({'name': name, 'email': email}, (email IS NOT NULL, email)) AS p
  FROM committers GROUP BY id
)
SELECT c.reviewer_id, r.p.name AS reviewer_name, c.author_id, a.p.name AS author_name,
       CAST(count(*) AS BIGINT) AS reviewed, CAST(count(DISTINCT c.repo_id) AS BIGINT) AS repos
FROM commits c
JOIN people r ON c.reviewer_id = r.id
JOIN people a ON c.author_id = a.id
GROUP BY c.reviewer_id, r.p.name, c.author_id, a.p.name
ORDER BY reviewed DESC, c.reviewer_id, c.author_id
