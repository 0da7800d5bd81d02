-- What cleaning learns about each feature of the training applications.
-- uses: application_cells
SELECT feature, median(number) AS number_fill, first(text ORDER BY text IS NULL, n_alike DESC, text) AS text_fill,
       100 * (count(*) - count(number) - count(text)) <= 40 * count(*) AS kept
FROM (SELECT *, count(*) OVER (PARTITION BY feature, text) AS n_alike FROM application_cells WHERE is_known)
GROUP BY feature
