SELECT * FROM load_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
