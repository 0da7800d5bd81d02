"""Declared schemas of the raw tables.

A stored table must contain every declared column and may have extra ones. Application tables declare only
their key and label, because all of their other columns are candidate features.
"""

APPLICATION_TABLES = ("application_train", "application_test")

# Maps each history table to its loan ID column.
LOAN_KEYS = {
    "bureau": "sk_id_bureau",
    "previous_application": "sk_id_prev",
    "installments_payments": "sk_id_prev",
    "pos_cash_balance": "sk_id_prev",
    "credit_card_balance": "sk_id_prev",
}
HISTORY_TABLES = tuple(LOAN_KEYS)

SCHEMAS = {
    "application_train": "sk_id_curr BIGINT, target INT",
    "application_test": "sk_id_curr BIGINT",
    "bureau": """
        sk_id_curr BIGINT, sk_id_bureau BIGINT, credit_active STRING, credit_type STRING,
        days_credit BIGINT, credit_day_overdue BIGINT, cnt_credit_prolong BIGINT,
        amt_credit_sum DOUBLE, amt_credit_sum_debt DOUBLE, amt_credit_max_overdue DOUBLE,
        amt_annuity DOUBLE""",
    "bureau_csv": "file_name STRING, line_no BIGINT, raw_line STRING",
    "previous_application": """
        sk_id_curr BIGINT, sk_id_prev BIGINT, name_contract_status STRING, name_contract_type STRING,
        amt_application DOUBLE, amt_credit DOUBLE, amt_annuity DOUBLE, amt_down_payment DOUBLE,
        cnt_payment DOUBLE""",
    "installments_payments": """
        sk_id_curr BIGINT, sk_id_prev BIGINT, num_instalment_number BIGINT,
        days_instalment DOUBLE, days_entry_payment DOUBLE, amt_payment DOUBLE""",
    "pos_cash_balance": """
        sk_id_curr BIGINT, sk_id_prev BIGINT, months_balance BIGINT, sk_dpd BIGINT, sk_dpd_def BIGINT""",
    "credit_card_balance": """
        sk_id_curr BIGINT, sk_id_prev BIGINT, months_balance BIGINT, amt_balance DOUBLE, sk_dpd BIGINT""",
    "loan_requests": """
        request_id BIGINT, submitted_at TIMESTAMP, ext_source_2 INT, ext_source_3 INT,
        loan_amount DOUBLE, monthly_payment DOUBLE, age INT, years_employed DOUBLE,
        employer_type STRING, education STRING, gender STRING, debt_ratio INT, late_payment_rate INT""",
    "model_trees": """
        tree_id BIGINT, model_name STRING, round_no INT,
        nodes ARRAY<STRUCT<
            node_no: INT, feature: STRING, threshold: DOUBLE, categories: ARRAY<STRING>,
            missing_left: BOOLEAN, left_no: INT, right_no: INT, gain: DOUBLE, cover: BIGINT,
            leaf_value: DOUBLE>>""",
    "feature_glossary": "feature STRING, title STRING, relevance STRING",
}
