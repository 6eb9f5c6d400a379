"""Enrich listings with location data, exchange rates, comparables and relisting detection."""
