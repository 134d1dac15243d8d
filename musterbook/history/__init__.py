"""History tracking for appointments, people and orgs over time and across extracts."""
