"""Writers for JSON feeds, CSV datasets and tables, with versioning for atomic commits."""
