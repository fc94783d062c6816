"""Rule tables and Column expressions."""
