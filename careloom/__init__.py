"""Spark jobs that transform hospital discharge and laboratory records into OMOP tables."""

from careloom.session import build_session
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Warehouse

__all__ = ["HospitalSource", "Warehouse", "build_session"]
