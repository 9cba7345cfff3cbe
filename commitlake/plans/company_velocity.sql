-- Yearly totals and distinct authors per company across repositories.
SELECT CAST(year(c.dt) AS INTEGER) AS year, co.name AS company,
       CAST(count(DISTINCT c.author_id) AS BIGINT) AS committers,
       CAST(sum(c.inserts) AS BIGINT) AS total_inserts,
       CAST(sum(c.deletes) AS BIGINT) AS total_deletes,
       CAST(sum(c.files) AS BIGINT) AS total_files,
       CAST(count(c.author_id) AS BIGINT) AS commits
FROM commits c
JOIN committers p ON c.author_id = p.id
JOIN companies co ON p.company_id = co.id
WHERE c.repo_id IN (SELECT id FROM repositories)
GROUP BY year(c.dt), co.name
ORDER BY year DESC NULLS FIRST, total_inserts DESC NULLS FIRST, total_deletes DESC NULLS FIRST,
         total_files DESC NULLS FIRST, company NULLS FIRST
