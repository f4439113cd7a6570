"""DataFrame transformations that build the clinical tables of the OMOP model."""
