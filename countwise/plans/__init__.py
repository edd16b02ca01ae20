"""Query plans: named reports, analytics, models and the export suite."""
