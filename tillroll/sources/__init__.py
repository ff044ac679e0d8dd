"""Reading and writing: source tables, dated zones, staging and the warehouse."""
