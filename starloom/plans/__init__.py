"""The sales warehouse built from the operators: silver, gold, quality, reports and jobs."""
