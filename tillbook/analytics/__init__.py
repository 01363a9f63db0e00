"""Reports and analyses over the stored tables."""
