"""Column expressions: typing rules for landed text, lead rules and revenue."""
