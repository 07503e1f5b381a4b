"""Column functions (Column -> Column) for text, numbers and lists."""
