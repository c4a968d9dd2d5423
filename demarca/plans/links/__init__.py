"""Jobs that check the license and data links listed in the sheets."""
