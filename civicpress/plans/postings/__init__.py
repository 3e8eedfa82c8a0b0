"""Pipeline that builds open job postings from fetched job board pages."""
