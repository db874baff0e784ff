"""Freshness, volume, orphan, null and duplicate monitors, and the incidents they raise."""
