-- List, in a stable order, the categories of the text features that survive cleaning.
-- uses: training_categories, application_fills
SELECT feature, category, category_no FROM training_categories JOIN application_fills USING (feature) WHERE kept
