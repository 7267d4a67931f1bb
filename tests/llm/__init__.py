"""Tests for the corpus operators. All texts, insults and credentials are synthetic."""
