WITH g AS (SELECT DISTINCT model, split FROM model_scores),
s AS (
  SELECT model, split, probability AS p,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM model_scores WHERE probability IS NOT NULL GROUP BY model, split, probability),
r AS (
  SELECT *,
    sum(neg) OVER (PARTITION BY model, split ORDER BY p
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below,
    sum(pos) OVER (PARTITION BY model, split ORDER BY p DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY model, split ORDER BY p DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY model, split) AS big_p,
    sum(neg) OVER (PARTITION BY model, split) AS big_n
  FROM s),
m AS (
  SELECT model, split,
    CASE WHEN max(big_p) > 0 AND max(big_n) > 0
         THEN sum(pos * (coalesce(neg_below, 0) + 0.5 * neg)) / (max(big_p) * max(big_n))
         ELSE 0.0 END AS roc_auc,
    CASE WHEN max(big_p) > 0 AND max(big_n) > 0
         THEN sum(CASE WHEN pos > 0 THEN (pos / big_p) * (tp / (tp + fp)) ELSE 0 END)
         ELSE 0.0 END AS average_precision
  FROM r GROUP BY model, split)
SELECT g.model, g.split, coalesce(m.roc_auc, 0.0) AS roc_auc,
       coalesce(m.average_precision, 0.0) AS average_precision
FROM g LEFT JOIN m USING (model, split)
