WITH bank AS (
  SELECT item_id,
    regexp_extract(trim(regexp_replace(regexp_replace(lower(coalesce(question, '')), '[!-/:-@\[-`{-~]', '', 'g'),
                                       '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '^[^ ]*') AS first_word,
    nullif(lower(trim(level)), '') AS level,
    len(list_filter(string_split(regexp_replace(coalesce(article, ''),
        '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), lambda w: w <> '')) AS words
  FROM question_bank),
dims AS (
  SELECT item_id, 'question_type' AS dimension,
         CASE WHEN first_word IN ('what', 'who', 'where', 'when', 'why', 'how') THEN first_word ELSE 'other' END AS value FROM bank
  UNION ALL SELECT item_id, 'level', coalesce(level, 'unknown') FROM bank
  UNION ALL SELECT item_id, 'article_length', CAST(least(words, 1000) // 100 AS VARCHAR) FROM bank),
names AS (SELECT unnest(['question_type', 'level', 'article_length']) AS dimension),
rows AS (
  SELECT s.model, s.split, n.dimension, coalesce(d.value, 'unknown') AS value, s.label, s.prediction
  FROM model_scores s CROSS JOIN names n LEFT JOIN dims d ON d.item_id = s.item_id AND d.dimension = n.dimension),
counts AS (
  SELECT model, split, dimension, value, count(*) AS rows,
         count(*) FILTER (prediction = 1 AND label = 0) AS fp, count(*) FILTER (prediction = 0 AND label = 1) AS fn,
         count(*) FILTER (prediction = 0 AND label = 0) AS tn, count(*) FILTER (prediction = 1 AND label = 1) AS tp
  FROM rows GROUP BY ALL)
SELECT model, split, dimension, value, rows, fp AS false_positives, fn AS false_negatives, (tp + tn) / rows AS accuracy,
       (coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) + coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)) / 2 AS macro_f1
FROM counts
