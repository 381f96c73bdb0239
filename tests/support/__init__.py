"""Test data builders and brute-force reference implementations. All data is synthetic."""
