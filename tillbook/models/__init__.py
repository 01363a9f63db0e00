"""Models trained on sales data. Each is deterministic and trains only on data up to a cutoff date."""
