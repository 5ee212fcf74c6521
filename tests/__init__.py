"""Tests for the wordtide library."""
