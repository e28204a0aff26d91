WITH a AS (
  SELECT model, split, count(*) AS rows,
         avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg(probability) AS mean_probability,
         sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tp0,
         sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp1,
         sum(CASE WHEN prediction = 0 THEN 1 ELSE 0 END) AS pred0,
         sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END) AS pred1,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS true0,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS true1
  FROM model_scores GROUP BY model, split),
b AS (
  SELECT *,
    CASE WHEN pred0 = 0 THEN 0.0 ELSE tp0 / pred0 END AS precision_0,
    CASE WHEN true0 = 0 THEN 0.0 ELSE tp0 / true0 END AS recall_0,
    CASE WHEN pred1 = 0 THEN 0.0 ELSE tp1 / pred1 END AS precision_1,
    CASE WHEN true1 = 0 THEN 0.0 ELSE tp1 / true1 END AS recall_1
  FROM a),
c AS (
  SELECT *,
    CASE WHEN precision_0 + recall_0 = 0 THEN 0.0
         ELSE 2 * precision_0 * recall_0 / (precision_0 + recall_0) END AS f1_0,
    CASE WHEN precision_1 + recall_1 = 0 THEN 0.0
         ELSE 2 * precision_1 * recall_1 / (precision_1 + recall_1) END AS f1_1
  FROM b)
SELECT model, split, rows, accuracy, mean_probability,
       precision_0, recall_0, f1_0, precision_1, recall_1, f1_1,
       (precision_0 + precision_1) / 2 AS macro_precision,
       (recall_0 + recall_1) / 2 AS macro_recall,
       (f1_0 + f1_1) / 2 AS macro_f1
FROM c
