WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM quiz_attempts ORDER BY attempt_id),
k AS (
  SELECT item_id,
    CASE WHEN upper(trim(answer)) IN ('A', 'B', 'C', 'D') THEN upper(trim(answer))
         WHEN trim(answer) = '0' THEN 'A' WHEN trim(answer) = '1' THEN 'B'
         WHEN trim(answer) = '2' THEN 'C' WHEN trim(answer) = '3' THEN 'D' END AS key,
    substr(article, 1, 120) AS article_snippet, question
  FROM question_bank),
g AS (
  SELECT a.*, k.key, k.article_snippet, k.question,
    CASE WHEN upper(trim(a.user_answer)) IN ('A', 'B', 'C', 'D') THEN upper(trim(a.user_answer)) END AS choice
  FROM a LEFT JOIN k USING (item_id))
SELECT attempt_id, session_id, item_id, choice,
  CASE WHEN key IS NULL THEN NULL WHEN choice IS NULL THEN false ELSE choice = key END AS correct,
  article_snippet, question, latency_ms, answered_at
FROM g
