"""Jobs that validate, repair and profile the geometries in boundary files."""
