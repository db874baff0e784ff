"""Tests for the corpus operators. All texts, identifiers, chats and pages are synthetic."""
