"""Typed readers, quarantines and writers for the plaza tables."""
