"""Licence notice detection."""
