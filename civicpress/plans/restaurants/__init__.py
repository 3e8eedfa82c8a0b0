"""Newly opened food businesses, from the business registry and health inspections."""
