-- The intake model's precision, recall and F1 per class and on average.
-- uses: intake_scores
WITH classes AS (
    SELECT if(class = 1, 'Default', 'No Default') AS class_name,
           count(*) FILTER (target = class AND predicted = class) AS hits, count(*) FILTER (target = class) AS support,
           hits / greatest(count(*) FILTER (predicted = class), 1) AS p, hits / greatest(support, 1) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM (SELECT target, (probability >= 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM intake_scores)
    GROUP BY class
)
SELECT *, (SELECT sum(hits) / sum(support) FROM classes) AS accuracy FROM (
    SELECT class_name, p AS precision_score, r AS recall_score, f1 AS f1_score, support FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support),
                     sum(support)::BIGINT FROM classes
)
