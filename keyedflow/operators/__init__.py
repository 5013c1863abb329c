"""The data work as DataFrame functions: words, records, tables, joins,
as-of operators, sketches and the rating model."""
