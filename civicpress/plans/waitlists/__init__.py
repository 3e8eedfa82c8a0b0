"""School waitlist pipeline, built from weekly spreadsheet exports and the school directory."""
