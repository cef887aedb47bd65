"""Column expressions shared by the operators: parsing, hashing and time slicing."""
