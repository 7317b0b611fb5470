"""Jobs that modify the lake. Each writes reports and is safe to rerun after an interruption."""
