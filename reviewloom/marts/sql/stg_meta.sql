SELECT * EXCLUDE (main_category, run_date, raw) FROM ${staged_product_rows}
