WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM quiz_attempts ORDER BY attempt_id),
k AS (
  SELECT item_id,
    CASE WHEN upper(trim(answer)) IN ('A', 'B', 'C', 'D') THEN upper(trim(answer))
         WHEN trim(answer) = '0' THEN 'A' WHEN trim(answer) = '1' THEN 'B'
         WHEN trim(answer) = '2' THEN 'C' WHEN trim(answer) = '3' THEN 'D' END AS key
  FROM question_bank),
g AS (
  SELECT a.session_id, a.latency_ms,
    CASE WHEN k.key IS NULL THEN NULL
         WHEN upper(trim(a.user_answer)) IN ('A', 'B', 'C', 'D') THEN upper(trim(a.user_answer)) = k.key
         ELSE false END AS correct
  FROM a LEFT JOIN k USING (item_id))
SELECT session_id, count(*) AS attempts,
  count(*) FILTER (WHERE correct) AS n_correct,
  100.0 * count(*) FILTER (WHERE correct) / count(*) AS accuracy_pct,
  avg(latency_ms) AS mean_latency_ms
FROM g GROUP BY session_id
