-- Count repaid and defaulted loans in each split, to confirm that both have the same mix.
WITH classes AS (
    SELECT target, count(*) AS n, sum(count(*)) OVER () AS n_all, (n_all + 4) // 5 AS n_test
    FROM application_train GROUP BY target
), floors AS (
    SELECT *, n * n_test // n_all AS floor,
           row_number() OVER (ORDER BY n * n_test - floor * n_all DESC, target) AS place
    FROM classes
), quotas AS (
    SELECT target, n, floor + (place <= n_test - sum(floor) OVER ())::INT AS quota FROM floors
)
SELECT *, n_applications / sum(n_applications) OVER (PARTITION BY split_name) AS share, 100 * share AS pct
FROM (
    SELECT unnest(['train', 'test']) AS split_name, target, unnest([n - quota, quota])::BIGINT AS n_applications
    FROM quotas
)
WHERE n_applications > 0
