"""Model evaluation results on held-out data."""

import logging
from dataclasses import asdict, dataclass

from spendmart.storage.warehouse import Table, Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline scores for the metric named by `measure`. Scores are None if there are no rows to evaluate."""

    measure: str
    model: float | None
    baseline: float | None

    def record(self, transaction: Transaction, predictions: Table) -> "Evaluation":
        """Log the metrics and record them in the same transaction as their predictions."""
        log.info(
            "%s: %s %s, baseline %s",
            predictions.name,
            self.measure,
            self.model,
            self.baseline,
        )
        transaction.marks[f"{predictions.name}.evaluation"] = asdict(self)
        return self
