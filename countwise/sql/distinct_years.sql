SELECT DISTINCT year FROM incident_counts
