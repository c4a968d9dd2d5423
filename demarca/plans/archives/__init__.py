"""Jobs that process the boundary archives in the mirror."""
