"""Seeded hash used for every reproducible draw.

``md5(seed || ':' || key)`` as lower-case hex, ordered as text with the key
as tie-break.  It depends on neither partitioning nor row order, so a draw
is the same on any cluster size and on a rerun.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | Column, key: Column | str) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat_ws(":", seed_col.cast("string"), key_col.cast("string")))
