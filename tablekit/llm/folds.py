"""Which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True for documents kept back for testing: those whose CRC-32 of the doc_id's decimal
    text leaves ``fold`` when divided by ``folds``. A null doc_id is never held out."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))
