WITH a AS (
  SELECT model, split, count(probability) AS np,
    avg((probability - label) * (probability - label)) AS se_p,
    avg(abs(probability - label)) AS ae_p,
    sum((probability - label) * (probability - label)) AS ss_p,
    var_pop(CASE WHEN probability IS NOT NULL THEN label END)
      * count(CASE WHEN probability IS NOT NULL THEN label END) AS tot_p,
    avg((prediction - label) * (prediction - label)) AS se_d,
    avg(abs(prediction - label)) AS ae_d,
    sum((prediction - label) * (prediction - label)) AS ss_d,
    var_pop(label) * count(label) AS tot_d
  FROM model_scores GROUP BY model, split),
b AS (
  SELECT model, split,
    CASE WHEN np > 0 THEN se_p END AS brier,
    CASE WHEN np > 0 THEN se_p ELSE se_d END AS mse,
    CASE WHEN np > 0 THEN ae_p ELSE ae_d END AS mae,
    CASE WHEN np > 0 THEN ss_p ELSE ss_d END AS ss,
    CASE WHEN np > 0 THEN tot_p ELSE tot_d END AS tot
  FROM a)
SELECT model, split, brier, mse, sqrt(mse) AS rmse, mae,
  CASE WHEN tot > 1e-12 THEN 1 - ss / tot WHEN ss = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM b
