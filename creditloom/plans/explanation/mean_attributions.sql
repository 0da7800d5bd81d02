-- Each model feature's mean absolute attribution, and its rank by that.
-- uses: model_attributions
SELECT feature, avg(abs(attribution)) AS size, row_number() OVER (ORDER BY size DESC, feature)::INT AS feature_rank
FROM model_attributions GROUP BY feature
