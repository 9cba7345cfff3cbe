-- NULL or repeated primary keys in the four warehouse tables.
WITH keys AS (
  SELECT 'committers' AS table_name, CAST(id AS VARCHAR) AS key_text FROM committers
  UNION ALL SELECT 'companies', CAST(id AS VARCHAR) FROM companies
  UNION ALL SELECT 'repositories', CAST(id AS VARCHAR) FROM repositories
  UNION ALL SELECT 'commits', CASE WHEN repo_id IS NULL OR hash IS NULL THEN NULL
                                   ELSE CAST(repo_id AS VARCHAR) || '/' || hash END FROM commits
)
SELECT table_name, key_text, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN key_text IS NULL THEN 'null' ELSE 'duplicate' END AS kind
FROM keys GROUP BY table_name, key_text
HAVING key_text IS NULL OR count(*) >= 2
