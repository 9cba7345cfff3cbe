-- Commits in repository totals that reach no company, with the first reason that applies.
WITH status AS (
  SELECT p.id,
         bool_or(co.id IS NOT NULL) AS has_company,
         bool_and(p.company_id IS NULL) AS all_null_company
  FROM committers p LEFT JOIN (SELECT DISTINCT id FROM companies) co ON p.company_id = co.id
  GROUP BY p.id
)
SELECT c.repo_id, c.hash, c.author_id,
       CASE WHEN c.author_id IS NULL THEN 'no_author'
            WHEN s.id IS NULL THEN 'unknown_author'
            WHEN s.all_null_company THEN 'no_company'
            ELSE 'unknown_company' END AS reason
FROM commits c
LEFT JOIN status s ON c.author_id = s.id
WHERE c.repo_id IN (SELECT id FROM repositories)
  AND NOT coalesce(s.has_company, false)
