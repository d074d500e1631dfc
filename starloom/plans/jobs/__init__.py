"""Layer jobs over a lake folder: landing, silver, gold, publishing and the full refresh."""
