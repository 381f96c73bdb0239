"""Bounded-size sketches and samples for approximate analytics."""
