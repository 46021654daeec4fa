"""Column expressions shared by every operator. All are independent of the session time zone."""
