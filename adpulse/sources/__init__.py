"""Readers for the ad log, its raw text form and the side tables the jobs use."""
