"""Time series and breakdowns of sentiment and its drivers, for use in dashboards."""
