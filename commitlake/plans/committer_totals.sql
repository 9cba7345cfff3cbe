-- Lifetime totals per company, person name and email.
SELECT co.name AS companyname, p.name, p.email,
       CAST(sum(c.inserts) AS BIGINT) AS total_inserts,
       CAST(sum(c.deletes) AS BIGINT) AS total_deletes,
       CAST(sum(c.files) AS BIGINT) AS total_files,
       CAST(count(c.author_id) AS BIGINT) AS commits
FROM commits c
JOIN committers p ON c.author_id = p.id
JOIN companies co ON p.company_id = co.id
GROUP BY co.name, p.name, p.email
ORDER BY total_inserts DESC NULLS FIRST, total_deletes DESC NULLS FIRST,
         total_files DESC NULLS FIRST, companyname NULLS FIRST, p.name NULLS FIRST,
         p.email NULLS FIRST
