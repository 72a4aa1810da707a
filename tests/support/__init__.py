"""Test data builders and independent reference implementations of the library's logic."""
