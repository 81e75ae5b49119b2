"""Data sources and storage: raw deliveries, warehouse tables and scratch space."""
