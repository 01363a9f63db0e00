"""Data quality checks: constraint validation, and detection of likely errors that violate no constraint."""
