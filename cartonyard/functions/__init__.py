"""Column expressions for the warehouse's business rules."""
