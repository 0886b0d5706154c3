"""Row-level Column expressions. All modules except ``index_mappings`` use only Spark's built-in functions."""
