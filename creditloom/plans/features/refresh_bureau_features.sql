-- Merge the delivered credits into the saved bureau features, once, however often it is run.
-- uses: all_credits AS credits, credit_totals
SELECT * FROM credit_totals JOIN (
    SELECT sk_id_curr,
           CASE WHEN bool_and(is_delivered) THEN 'inserted' WHEN bool_or(is_delivered) THEN 'updated'
                ELSE 'unchanged' END AS change_kind
    FROM credits GROUP BY sk_id_curr
) USING (sk_id_curr)
