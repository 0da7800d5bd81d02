-- Tell each denied customer which of their own answers, at most four, raised their risk most.
-- uses: request_inputs AS model_inputs, model_scores, model_attributions, request_answers
SELECT id AS request_id, row_number() OVER (PARTITION BY id ORDER BY attribution DESC, feature)::INT AS reason_no,
       feature, attribution
FROM model_attributions JOIN model_scores USING (id) JOIN request_answers USING (id, feature)
WHERE probability >= 0.2 AND attribution > 1e-9
QUALIFY reason_no <= 4
