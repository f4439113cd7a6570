"""Reports on stays, wards, conditions, lab results and patients."""
