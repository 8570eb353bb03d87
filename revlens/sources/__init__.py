"""Reading and writing tables, reports and raw deliveries."""
