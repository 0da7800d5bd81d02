-- The feature rows of valid requests as input to the full model.
-- uses: valid_requests, request_answers, feature_defaults
SELECT 'full' AS model_name, id, feature,
       coalesce(number, number_default) AS number, coalesce(text, text_default) AS text
FROM (SELECT request_id AS id, unnest((SELECT list(feature) FROM feature_defaults)) AS feature FROM valid_requests)
JOIN feature_defaults USING (feature)
LEFT JOIN request_answers USING (id, feature)
