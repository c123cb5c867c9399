"""Feature definitions and dataset assembly."""
