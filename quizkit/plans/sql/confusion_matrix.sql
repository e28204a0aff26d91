WITH g AS (SELECT DISTINCT model, split FROM model_scores),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(label, prediction))
SELECT g.model, g.split, cells.label, cells.prediction,
       (SELECT count(*) FROM model_scores s
         WHERE s.model = g.model AND s.split = g.split
           AND s.label = cells.label AND s.prediction = cells.prediction) AS n
FROM g, cells
