"""Column expressions: text, lenient parsing, labels, periods, rates and formatting."""
