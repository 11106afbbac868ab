"""Audits of the raw topics and of the stored detail tables."""
