-- Yearly totals per repository and person; the company only filters.
SELECT CAST(year(c.dt) AS INTEGER) AS year, r.path AS repo, p.name, p.email,
       CAST(sum(c.inserts) AS BIGINT) AS total_inserts,
       CAST(sum(c.deletes) AS BIGINT) AS total_deletes,
       CAST(sum(c.files) AS BIGINT) AS total_files,
       CAST(count(c.author_id) AS BIGINT) AS commits
FROM commits c
JOIN repositories r ON c.repo_id = r.id
JOIN committers p ON c.author_id = p.id
JOIN companies co ON p.company_id = co.id
GROUP BY year(c.dt), r.path, p.name, p.email
ORDER BY year DESC NULLS FIRST, total_inserts DESC NULLS FIRST, total_deletes DESC NULLS FIRST,
         total_files DESC NULLS FIRST, repo NULLS FIRST, p.name NULLS FIRST, p.email NULLS FIRST
