SELECT * FROM ${changed_values} WHERE column_name IN ('parent_asin', 'text', 'store', 'title')
