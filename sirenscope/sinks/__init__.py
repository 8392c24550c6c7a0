"""Writers for landed and derived tables."""
