"""Jobs that transform field forms into steps, schedules and deployments."""
