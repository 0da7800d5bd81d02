-- Map the employer and education of every request, valid or not, to categories known from training.
WITH employers AS (SELECT DISTINCT organization_type AS name FROM application_train),
levels AS (SELECT DISTINCT name_education_type AS name FROM application_train)
SELECT request_id,
       coalesce(
           (SELECT min(name) FROM employers WHERE CASE employer_type
                WHEN 'Business Entity' THEN contains(name, 'Business') OR contains(name, 'Entity')
                WHEN 'Government' THEN contains(lower(name), 'gov')
                WHEN 'Self-employed' THEN contains(lower(name), 'self') END),
           (SELECT min(name) FROM employers), 'Other') AS organization_type,
       coalesce(
           (SELECT min(name) FROM levels WHERE name = education),
           (SELECT min(name) FROM levels WHERE list_bool_or([contains(name, word) FOR word IN words])),
           (SELECT min(name) FROM levels), 'Higher education') AS name_education_type
FROM (SELECT DISTINCT *, regexp_extract_all(education, '[^\pZ\t-\r\x85]+') AS words FROM loan_requests)
