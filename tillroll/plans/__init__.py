"""The shop's jobs: cleaning, modelling, gates, loads and reports."""
