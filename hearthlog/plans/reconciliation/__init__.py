"""Jobs that reconcile forms with recordings and diagnose discrepancies."""
