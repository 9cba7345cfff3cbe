-- Per repository path: the fewest authors who together wrote half of its insertions.
WITH per_author AS (
  SELECT r.path, c.author_id, coalesce(sum(c.inserts), 0) AS ins
  FROM commits c JOIN repositories r ON c.repo_id = r.id
  WHERE c.author_id IS NOT NULL
  GROUP BY r.path, c.author_id
), running AS (
  SELECT *, sum(ins) OVER (PARTITION BY path ORDER BY ins DESC, author_id
                           ROWS UNBOUNDED PRECEDING) AS upto,
         sum(ins) OVER (PARTITION BY path) AS total,
         row_number() OVER (PARTITION BY path ORDER BY ins DESC, author_id) AS k
  FROM per_author
)
SELECT path, CAST(count(*) AS BIGINT) AS authors, CAST(max(total) AS BIGINT) AS total_inserts,
       CAST(min(CASE WHEN total > 0 AND upto * 2 >= total THEN k END) AS BIGINT) AS bus_factor,
       CAST(max(ins) AS DOUBLE) / CASE WHEN max(total) > 0 THEN max(total) END AS top_author_share
FROM running GROUP BY path
ORDER BY bus_factor NULLS LAST, path
