"""Column expressions shared by the operators: code dictionaries and dates."""
