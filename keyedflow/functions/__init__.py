"""Column expressions: tokenizing, decimal keys and record rendering."""
