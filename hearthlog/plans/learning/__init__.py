"""Jobs that fit models to the temperature traces."""
