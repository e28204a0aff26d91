SELECT l.split, l.item_id, l.opt_label, l.label,
       CASE WHEN l.prediction = 1 OR s.prediction = 1 THEN 1 ELSE 0 END AS prediction
FROM model_scores l
JOIN model_scores s
  ON l.split = s.split AND l.item_id = s.item_id AND l.opt_label = s.opt_label
WHERE l.model = 'logistic' AND s.model = 'calibrated_svm'
