"""Models for imputing posting fields, profiling employers and occupations, and forecasting."""
