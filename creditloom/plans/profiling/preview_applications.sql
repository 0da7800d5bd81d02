-- Fetch training applications by their position in key order, for a first look or a spot check.
-- uses: finite_applications
SELECT row_number() OVER (ORDER BY sk_id_curr) - 1 AS row_no, * FROM finite_applications
QUALIFY row_no < 5 OR row_no = 42
