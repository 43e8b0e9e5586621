"""Taxonomy and master data governance.

These jobs surface candidates for manual review and apply the reviewers' decisions.
"""
