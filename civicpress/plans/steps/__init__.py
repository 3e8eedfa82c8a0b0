"""Individual cleaning steps, each run in isolation on a full raw table to show its output."""
