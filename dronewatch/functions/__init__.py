"""Column expressions: the alert rule, the alert sentence, time text and geometry."""
