"""Reports over the silver and gold tables."""
