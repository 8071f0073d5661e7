"""Analyses that complement the marts: mobility, audiences, proximity, contacts and estimates."""
