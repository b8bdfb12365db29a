"""Jobs that label readings and prepare the dashboard."""
