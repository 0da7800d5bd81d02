-- The cells of known and new applications after cleaning.
-- uses: application_cells, application_fills
SELECT is_known, id, feature, column_no, kind <> 'text' AS is_numeric,
       coalesce(number, number_fill) AS number, coalesce(text, text_fill) AS text
FROM application_cells JOIN application_fills USING (feature)
WHERE kept
