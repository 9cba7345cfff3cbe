-- Per person id and year: first and last commit, repositories, commits, insertions, reviews.
WITH people AS (
  SELECT id AS person_id,
         arg_min({'name': name, 'email': email}, (email IS NOT NULL, email)) AS p
  FROM committers GROUP BY id
), authored AS (
  SELECT author_id AS person_id, year(dt) AS year, min(dt) AS first_commit,
         max(dt) AS last_commit, count(DISTINCT repo_id) AS repos, count(*) AS commits,
         sum(inserts) AS total_inserts
  FROM commits WHERE author_id IS NOT NULL GROUP BY author_id, year(dt)
), reviewed AS (
  SELECT reviewer_id AS person_id, year(dt) AS year, count(*) AS reviewed
  FROM commits WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id, year(dt)
), activity AS (
  SELECT coalesce(a.person_id, r.person_id) AS person_id, coalesce(a.year, r.year) AS year,
         a.first_commit, a.last_commit, a.repos, a.commits, a.total_inserts, r.reviewed
  FROM authored a FULL OUTER JOIN reviewed r
    ON a.person_id = r.person_id AND a.year IS NOT DISTINCT FROM r.year
)
SELECT x.person_id, people.p.name AS name, people.p.email AS email,
       CAST(x.year AS INTEGER) AS year, x.first_commit, x.last_commit,
       CAST(coalesce(x.repos, 0) AS BIGINT) AS repos,
       CAST(coalesce(x.commits, 0) AS BIGINT) AS commits,
       CAST(x.total_inserts AS BIGINT) AS total_inserts,
       CAST(coalesce(x.reviewed, 0) AS BIGINT) AS reviewed
FROM activity x JOIN people USING (person_id)
