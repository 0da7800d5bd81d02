-- The outside ratings, turned so that higher means riskier.
-- uses: finite_applications
SELECT grp, target, -rating AS score
FROM finite_applications UNPIVOT INCLUDE NULLS (rating FOR grp IN (ext_source_1, ext_source_2, ext_source_3))
