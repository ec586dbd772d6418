"""Column expressions shared by the operators: validation rules and reproducible draws."""
