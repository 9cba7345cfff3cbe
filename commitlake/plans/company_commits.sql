-- Totals and distinct authors per repository path and company.
SELECT r.path, co.name, CAST(count(DISTINCT c.author_id) AS BIGINT) AS committers,
       CAST(sum(c.inserts) AS BIGINT) AS total_inserts,
       CAST(sum(c.deletes) AS BIGINT) AS total_deletes,
       CAST(sum(c.files) AS BIGINT) AS total_files,
       CAST(count(c.author_id) AS BIGINT) AS commits
FROM commits c
JOIN repositories r ON c.repo_id = r.id
JOIN committers p ON c.author_id = p.id
JOIN companies co ON p.company_id = co.id
GROUP BY r.path, co.name
ORDER BY total_inserts DESC NULLS FIRST, total_deletes DESC NULLS FIRST,
         total_files DESC NULLS FIRST, r.path NULLS FIRST, co.name NULLS FIRST
