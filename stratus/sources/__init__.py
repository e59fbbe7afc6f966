"""Readers: tables, the weather-service fetcher, the geocoder and line files."""
