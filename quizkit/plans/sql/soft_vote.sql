SELECT split, item_id, opt_label, max(label) AS label,
  CASE WHEN count(*) FILTER (WHERE model = 'logistic') > 0
        AND count(*) FILTER (WHERE model = 'calibrated_svm') > 0
       THEN (max(probability) FILTER (WHERE model = 'logistic')
             + max(probability) FILTER (WHERE model = 'calibrated_svm')) / 2 END AS probability,
  CASE WHEN count(*) FILTER (WHERE model = 'logistic') > 0
        AND count(*) FILTER (WHERE model = 'calibrated_svm') > 0
        AND max(probability) FILTER (WHERE model = 'logistic') IS NOT NULL
        AND max(probability) FILTER (WHERE model = 'calibrated_svm') IS NOT NULL
       THEN CASE WHEN (max(probability) FILTER (WHERE model = 'logistic')
                       + max(probability) FILTER (WHERE model = 'calibrated_svm')) / 2 >= 0.5
                 THEN 1 ELSE 0 END END AS prediction
FROM model_scores
WHERE model IN ('logistic', 'calibrated_svm')
GROUP BY split, item_id, opt_label
