-- Fill and standardize the numeric columns of known and new applicants with training statistics.
-- uses: application_cells, application_fills
WITH filled AS (
    SELECT table_name, is_known, id, feature, coalesce(number, number_fill) AS x
    FROM application_cells JOIN application_fills USING (feature) WHERE kind <> 'text'
), scales AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM filled WHERE is_known GROUP BY feature
), scaled AS (
    SELECT table_name AS source_table, id AS sk_id_curr, feature, (x - mean) / deviation AS z
    FROM filled JOIN scales USING (feature)
)
SELECT * FROM (
    PIVOT scaled ON feature IN (
        cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price, region_population_relative,
        days_birth, days_employed, days_registration, days_id_publish, own_car_age, flag_mobil, flag_emp_phone,
        flag_work_phone, flag_phone, flag_email, cnt_fam_members, region_rating_client,
        region_rating_client_w_city, hour_appr_process_start, reg_city_not_live_city, reg_city_not_work_city,
        ext_source_1, ext_source_2, ext_source_3, living_area_avg, living_area_medi, common_area_avg,
        obs_30_cnt_social_circle, def_30_cnt_social_circle, obs_60_cnt_social_circle, def_60_cnt_social_circle,
        days_last_phone_change, flag_document_3, flag_document_8, flag_document_16, flag_document_18,
        amt_req_credit_bureau_mon, amt_req_credit_bureau_qrt, amt_req_credit_bureau_year
    ) USING max(z)
)
