-- Drop application columns that are over 40% missing, and fill other gaps with the median or mode.
-- uses: cleaned_cells
SELECT * FROM (SELECT sk_id_curr, target FROM application_train)
JOIN (
    PIVOT (SELECT id AS sk_id_curr, feature, text FROM cleaned_cells WHERE is_known) ON feature IN (
        name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
        occupation_type, organization_type, wall_material
    ) USING max(text)
) USING (sk_id_curr)
JOIN (
    PIVOT (SELECT id AS sk_id_curr, feature, number FROM cleaned_cells WHERE is_known) ON feature IN (
        cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price, region_population_relative,
        days_birth, days_employed, days_registration, days_id_publish, own_car_age, flag_mobil, flag_emp_phone,
        flag_work_phone, flag_phone, flag_email, cnt_fam_members, region_rating_client,
        region_rating_client_w_city, hour_appr_process_start, reg_city_not_live_city, reg_city_not_work_city,
        ext_source_1, ext_source_2, ext_source_3, living_area_avg, living_area_medi, common_area_avg,
        obs_30_cnt_social_circle, def_30_cnt_social_circle, obs_60_cnt_social_circle, def_60_cnt_social_circle,
        days_last_phone_change, flag_document_3, flag_document_8, flag_document_16, flag_document_18,
        amt_req_credit_bureau_mon, amt_req_credit_bureau_qrt, amt_req_credit_bureau_year
    ) USING max(number)
) USING (sk_id_curr)
