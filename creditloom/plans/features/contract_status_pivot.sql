-- Count each applicant's earlier requests by whatever statuses occur.
WITH counts AS (
    SELECT sk_id_curr, 'prev_' || replace(lower(name_contract_status), ' ', '_') AS feature, count(*) AS n
    FROM previous_application WHERE name_contract_status IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT sk_id_curr, unnest((SELECT list(DISTINCT feature) FROM counts)) AS feature
    FROM (SELECT DISTINCT sk_id_curr FROM counts)
)
SELECT sk_id_curr, feature, coalesce(n, 0) AS n_rows FROM grid LEFT JOIN counts USING (sk_id_curr, feature)
