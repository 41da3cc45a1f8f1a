"""Labelled feature vectors, partitioned and materialised for iterative training."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.sources.scratch import pin

# Every iteration merges one model-sized result per task, so tasks shouldn't be needlessly small.
_ROWS_PER_TASK = 10_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Training ``rows`` with columns ``patient_id, label, features``, and their class counts."""

    rows: DataFrame
    cases: int
    controls: int

    @classmethod
    def of(cls, patients_df: DataFrame) -> "TrainingSet":
        """Materialise the patients with deterministic partitioning and row order.

        MLlib's random forest samples by row position, so a seed is only reproducible with a fixed layout.
        Counting the classes takes one extra pass over the labels.
        """
        df = patients_df.select("patient_id", "label", "features")
        cases, controls = df.agg(
            F.expr("count_if(label = 1)"), F.expr("count_if(label = 0)")
        ).first()
        logger.info("Training on %d cases and %d controls", cases, controls)
        n_partitions = max(math.ceil((cases + controls) / _ROWS_PER_TASK), 1)
        return cls(
            pin(
                df.repartition(n_partitions, "patient_id").sortWithinPartitions(
                    "patient_id"
                )
            ),
            cases,
            controls,
        )

    @property
    def has_both_classes(self) -> bool:
        return self.cases > 0 and self.controls > 0
