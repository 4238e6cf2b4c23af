"""Agency-specific export definitions and the transformations that map them to the canonical schema."""
