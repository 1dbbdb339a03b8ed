FROM foreign_keys
