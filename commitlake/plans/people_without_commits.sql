-- Stored people who authored no stored commit, with their review count.
SELECT p.id, p.name, p.email, co.name AS company,
       CAST((SELECT count(*) FROM commits c WHERE c.reviewer_id = p.id) AS BIGINT) AS reviewed
FROM committers p
LEFT JOIN companies co ON p.company_id = co.id
WHERE NOT EXISTS (SELECT 1 FROM commits c WHERE c.author_id = p.id)
