"""Column expressions: parsing, text, markup, arithmetic and formatting."""
