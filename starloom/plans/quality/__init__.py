"""Quality rules, their queries, the gate and exception reports."""
