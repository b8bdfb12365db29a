"""Jobs that compute household cooking metrics by stove type."""
