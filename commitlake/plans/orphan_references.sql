-- Non-NULL ids that point to no parent row.
SELECT 'commits.author_id' AS child, author_id AS value, CAST(count(*) AS BIGINT) AS rows
FROM commits WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM committers WHERE id IS NOT NULL)
GROUP BY author_id
UNION ALL
SELECT 'commits.reviewer_id', reviewer_id, count(*)
FROM commits WHERE reviewer_id IS NOT NULL AND reviewer_id NOT IN (SELECT id FROM committers WHERE id IS NOT NULL)
GROUP BY reviewer_id
UNION ALL
SELECT 'commits.repo_id', repo_id, count(*)
FROM commits WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT id FROM repositories WHERE id IS NOT NULL)
GROUP BY repo_id
UNION ALL
SELECT 'committers.company_id', company_id, count(*)
FROM committers WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM companies WHERE id IS NOT NULL)
GROUP BY company_id
