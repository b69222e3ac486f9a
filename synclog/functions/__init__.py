"""Column expressions shared by the operators: field checks, hashes and change payloads."""
