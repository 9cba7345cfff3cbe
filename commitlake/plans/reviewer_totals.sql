-- Commits each person reviewed.
SELECT p.name, p.email, CAST(count(*) AS BIGINT) AS reviewed,
       CAST(count(*) FILTER (WHERE c.reviewer_id = c.author_id) AS BIGINT) AS self_reviews,
       CAST(count(DISTINCT c.repo_id) AS BIGINT) AS repos,
       CAST(count(DISTINCT c.author_id) AS BIGINT) AS authors
FROM commits c
JOIN committers p ON c.reviewer_id = p.id
GROUP BY p.name, p.email
