"""Column expressions shared by the operators (money, text folding, parsing)."""
