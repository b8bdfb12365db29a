"""Jobs that parse, clean and write logger readings."""
