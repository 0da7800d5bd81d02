-- Write the training applications to applications_csv, and return what a recipient would read.
-- uses: finite_applications
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM finite_applications
