-- The numbered values of every text column of the training applications.
-- uses: application_cells
SELECT feature, text AS category, (row_number() OVER (PARTITION BY feature ORDER BY text) - 1)::INT AS category_no
FROM application_cells WHERE is_known AND text IS NOT NULL GROUP BY feature, text
