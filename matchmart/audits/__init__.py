"""Data quality audits for issues in raw deliveries and issues that remain after cleaning."""
