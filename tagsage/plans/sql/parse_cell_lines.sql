SELECT load_id, row_key, family, qualifier, value FROM cells
