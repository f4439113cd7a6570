"""Cleaned patients, stays, diagnoses and lab results, keyed by the hospital's source ids."""
