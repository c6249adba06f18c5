"""Batch jobs for listings and rating models."""
