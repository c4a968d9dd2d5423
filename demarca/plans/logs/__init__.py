"""Jobs that analyze the free-text logs of previous checks."""
