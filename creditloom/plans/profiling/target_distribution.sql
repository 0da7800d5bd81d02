-- Count repaid (0) and defaulted (1) loans, to show how unbalanced the classes are.
SELECT target, count(*) AS n_applications, count(*) / sum(count(*)) OVER () AS share, 100 * share AS pct
FROM application_train GROUP BY target
