"""Column expressions: numeric text, amounts, ratios and calendar fields."""
