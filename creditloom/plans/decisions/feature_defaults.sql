-- Learn the median or mode of every feature, to stand in for what a request does not supply.
-- uses: feature_cells
SELECT feature, median(number) AS number_default, first(text ORDER BY text IS NULL, n_alike DESC, text) AS text_default
FROM (SELECT *, count(*) OVER (PARTITION BY feature, text) AS n_alike FROM feature_cells)
GROUP BY feature
