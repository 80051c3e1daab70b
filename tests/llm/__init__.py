"""Tests for the corpus operators. All texts, pages, insults and credentials in them are synthetic."""
