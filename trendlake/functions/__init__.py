"""Column expressions. All modules except ``json_tree`` use only built-in Spark functions."""
