-- Yearly totals per repository; commits without an author add to the sums only.
SELECT CAST(year(c.dt) AS INTEGER) AS year, r.path,
       CAST(sum(c.inserts) AS BIGINT) AS total_inserts,
       CAST(sum(c.deletes) AS BIGINT) AS total_deletes,
       CAST(sum(c.files) AS BIGINT) AS total_files,
       CAST(count(c.author_id) AS BIGINT) AS commits
FROM commits c
JOIN repositories r ON c.repo_id = r.id
GROUP BY year(c.dt), r.path
ORDER BY year DESC NULLS FIRST, r.path NULLS FIRST
