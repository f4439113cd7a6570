"""Site-supplied SQL files as a data source."""

import re

from pyspark.sql import DataFrame

from careloom.schemas import SOURCE_SCHEMAS
from careloom.scratch import checkpoint
from careloom.sources import files
from careloom.sources.hospital import HospitalSource
