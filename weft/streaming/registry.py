"""Load registry files as they land, each file once, resuming after a stop.

Every landing file holds whole registry files. Each micro-batch loads or rejects
the files it holds that no earlier batch has handled; the handled-file ledger and
the loaded rows are written per batch, so a replayed batch rewrites its own output
and never sees itself as already handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.operators import tables as T
from weft.sources.schemas import REGISTER_LINES
