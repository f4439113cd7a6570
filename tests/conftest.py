"""Fixtures shared by all tests."""

from tests.fixtures import data_dir, messy_dir, sample_dir, small_dir, spark, spread_out

__all__ = ["data_dir", "messy_dir", "sample_dir", "small_dir", "spark", "spread_out"]
