SELECT row_key, family, qualifier, value, load_id FROM serving
